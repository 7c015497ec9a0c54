"""Corpus-wide counts of shingles or other keys, joined back to the texts that contain them.

A row per key and document would be many times the size of the corpus. Instead, texts are hash-partitioned
into shards, and each shard sends each distinct key once, as a few bytes inside a packed block, to the
reducer group that counts it. Responses include only keys that occur more than once, which are rare in natural text.

With millions of groups, a block per shard and group would be almost empty. A large corpus therefore shuffles
its keys in two stages, each of which routes on one digit of the reducer id and partially aggregates the
counts. Group and block sizes stay bounded regardless of corpus size or key skew.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, octet_length, pmod, xxhash64

from wayfold.llm.arrays import Ragged, changes, splitmix64, places, pack_hash_positions
from wayfold.llm.batches import ROW_BYTES, arrow_schema, slice_by_bytes

SHARD_BYTES = "spark.wayfold.llm.shardBytes"
MAX_FAN_OUT = "spark.wayfold.llm.maxFanOut"

CountLookup = Callable[[np.ndarray], np.ndarray]

_BLOCK_SCHEMA = "sender long, receiver long, marks binary, counts binary"
_UINT32_MAX = 2**32 - 1


def map_with_global_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    map_batch: Callable[[pa.Table, CountLookup], Mapping],
    output_schema: str,
) -> DataFrame:
    """Count 64-bit keys across all distinct ``texts``, then map over the texts with the global counts.

    ``extract_keys`` returns a batch's keys and their weights, or None for unit weights. ``map_batch`` takes
    a batch and a key-to-count lookup function, and returns the columns of ``output_schema`` by name.

    All texts see the same total for a key, and it is never an undercount, up to a cap of 2**32 - 1. About
    one key in 5,000 collides with another and shares its total, regardless of corpus size. Totals can
    therefore be used to order keys and filter out unique ones, but they don't prove a match.
    """
    stages = _plan_shuffle_stages(texts)
    schema = arrow_schema(output_schema)
    first_stage = stages[0]

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        """Hash each key to a slot: the reducer id followed by a 32-bit fingerprint of the key."""
        keys = splitmix64(keys)
        return (keys >> 32) * np.uint64(first_stage.groups) >> 32 << 32 | keys.astype(
            np.uint32
        )

    def count_shard(shard: pa.Table) -> pa.Table:
        keys, weights = zip(
            *(extract_keys(shard[part]) for part in slice_by_bytes(shard["text"]))
        )
        slots = np.concatenate([hash_to_slots(part) for part in keys])
        return first_stage.send(
            shard["shard"][0].as_py(),
            slots,
            None if weights[0] is None else np.concatenate(weights),
        )

    def map_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_totals = first_stage.read_answers(responses)
        parts = (
            map_batch(shard[part], lambda keys: lookup_totals(hash_to_slots(keys)))
            for part in slice_by_bytes(shard["text"])
        )
        return pa.concat_tables(pa.table(part, schema=schema) for part in parts)

    sharded = texts.withColumn(
        "shard", pmod(xxhash64("digest"), lit(first_stage.groups))
    ).groupBy("shard")
    return sharded.cogroup(
        _resolve_counts(sharded.applyInArrow(count_shard, _BLOCK_SCHEMA), stages)
    ).applyInArrow(map_shard, output_schema)


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle across ``groups`` groups. A slot's leading digit selects the receiver; its suffix goes in the ``marks`` column."""

    groups: int
    fan_out: int
    marks: int

    def send(
        self, sender: int, slots: np.ndarray, weights: np.ndarray | None
    ) -> pa.Table:
        """Sum the weights of each distinct slot and pack the results into one block per receiver."""
        if weights is None:
            slots, counts = np.unique(slots, return_counts=True)
        else:
            slots, inverse = np.unique(slots, return_inverse=True)
            counts = np.bincount(inverse, weights, len(slots))
        digits, suffixes = np.divmod(slots, np.uint64(self.marks))
        starts = np.flatnonzero(changes(digits))
        receivers = sender * self.fan_out % self.groups + digits[starts].astype(
            np.int64
        )
        return self._pack(
            np.full(len(starts), sender),
            receivers,
            Ragged(suffixes, np.append(starts, len(suffixes))),
            counts,
        )

    def unpack(self, blocks: pa.Table) -> tuple[Ragged, np.ndarray]:
        """Decode the slot suffixes of each block and their counts."""
        counts = Ragged.from_bytes(blocks["counts"], np.uint32)
        suffixes = np.zeros((len(counts.values), 8), np.uint8)
        suffixes[:, : self._mark_bytes] = Ragged.from_bytes(
            blocks["marks"]
        ).values.reshape(-1, self._mark_bytes)
        return counts.holding(suffixes.view("<u8").ravel()), counts.values

    def answer(
        self, blocks: pa.Table, suffixes: Ragged, totals: np.ndarray
    ) -> pa.Table:
        """Build responses to ``blocks`` with the ``totals`` of their suffixes, omitting those that occur once."""
        return self._pack(
            blocks["sender"],
            blocks["receiver"],
            suffixes.keep(totals > 1),
            totals[totals > 1],
        )

    def read_answers(self, responses: pa.Table) -> CountLookup:
        """Build a slot-to-total lookup function from all responses to one sender."""
        responses = responses.sort_by("receiver")
        suffixes, totals = self.unpack(responses)
        digits = suffixes.spread(
            responses["receiver"].to_numpy() % self.fan_out
        ).astype(np.uint64)
        known_slots = np.append(
            digits * np.uint64(self.marks) + suffixes.values, np.uint64(2**64 - 1)
        )
        totals = np.append(totals.astype(np.int64), 1)

        def lookup_totals(slots: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(known_slots, slots)
            return np.where(known_slots[indices] == slots, totals[indices], 1)

        return lookup_totals

    @property
    def _mark_bytes(self) -> int:
        return math.ceil((self.marks - 1).bit_length() / 8)

    def _pack(self, sender, receiver, suffixes: Ragged, counts: np.ndarray) -> pa.Table:
        packed = (
            suffixes.values.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._mark_bytes]
            .ravel()
        )
        return pa.table(
            {
                "sender": sender,
                "receiver": receiver,
                "marks": Ragged(packed, suffixes.offsets * self._mark_bytes).to_bytes(),
                "counts": suffixes.holding(
                    np.minimum(counts, _UINT32_MAX).astype(np.uint32)
                ).to_bytes(),
            }
        )


def _plan_shuffle_stages(texts: DataFrame) -> list[_ShuffleStage]:
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    shard_bytes = int(spark.conf.get(SHARD_BYTES, str(4 << 20)))
    max_fan_out = int(spark.conf.get(MAX_FAN_OUT, "16384"))
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    n_stages = next(
        n for n in itertools.count(1) if max(max_fan_out, 2) ** n >= n_shards
    )
    fan_out = math.ceil(n_shards ** (1 / n_stages))
    return [
        _ShuffleStage(fan_out**n_stages, fan_out, fan_out**remaining << 32)
        for remaining in reversed(range(n_stages))
    ]


def _resolve_counts(blocks: DataFrame, stages: Sequence[_ShuffleStage]) -> GroupedData:
    """Aggregate the first stage's ``blocks`` through all ``stages`` and return the responses grouped by sender."""
    stage, *later_stages = stages

    def aggregate_counts(received: pa.Table) -> pa.Table:
        suffixes, counts = stage.unpack(received)
        return stage.answer(
            received, suffixes, _sum_counts_by_key(suffixes.values, counts)
        )

    def forward_counts(received: pa.Table) -> pa.Table:
        suffixes, counts = stage.unpack(received)
        return later_stages[0].send(
            received["receiver"][0].as_py(), suffixes.values, counts
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        suffixes, _ = stage.unpack(received)
        return stage.answer(
            received, suffixes, later_stages[0].read_answers(responses)(suffixes.values)
        )

    by_receiver = blocks.groupBy("receiver")
    if later_stages:
        downstream_responses = _resolve_counts(
            by_receiver.applyInArrow(forward_counts, _BLOCK_SCHEMA), later_stages
        )
        responses = by_receiver.cogroup(downstream_responses).applyInArrow(
            relay_responses, _BLOCK_SCHEMA
        )
    else:
        responses = by_receiver.applyInArrow(aggregate_counts, _BLOCK_SCHEMA)
    return responses.filter(length("marks") > 0).groupBy("sender")


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts by 32-bit key and return each entry's total, in input order."""
    sorted_entries = np.sort(pack_hash_positions(keys << 32))
    groups = Ragged(
        places(sorted_entries),
        np.append(np.flatnonzero(changes(sorted_entries >> 32)), len(sorted_entries)),
    )
    totals = np.empty(len(keys), np.int64)
    totals[groups.values] = groups.spread(
        groups.reduce(counts[groups.values].astype(np.int64))
    )
    return totals
