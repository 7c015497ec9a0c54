"""Build a web archive index of captures ordered by URL key and time, using an external merge sort.

Each task sorts its input into runs and range-partitions them by a shared set of sampled splitters. One task
per partition then merges its runs with a loser tree (Knuth, The Art of Computer Programming,
5.4.1). Splitters are full sort keys, so the captures of a single URL can span tasks, which avoids skew.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
)

from wayfold.llm.arrays import changes, prefix_sums
from wayfold.llm.batches import map_batches
from wayfold.llm.corpus import in_group_sample
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize_to_parquet

_SAMPLES_PER_PARTITION = 64
_MAX_PARTITIONS = 200_000
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """The URL in a form that sorts by site: ``https://www.Example.com/a/?y=1&x#z`` is ``com,example)/a?x&y=1``."""
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def capture_histories(
    records: DataFrame, part_rows: int = 100_000, run_rows: int = 10_000
) -> DataFrame:
    """Add ``url_key``, index ``position`` and ``capture_number`` columns to archive ``records``.

    Positions are 0-based and ordered by URL key, ``fetched_at`` and ``page_id``, with nulls last. Ties,
    such as duplicate rows, are broken by file and offset. Each URL's captures are numbered from 1 in that
    order. Each merge task holds about ``part_rows`` records. Empty input produces an empty result.
    """
    spark = records.sparkSession
    keyed = records.drop("position", "capture_number", "part").withColumn(
        "url_key", url_key("url")
    )
    keyed = materialize_to_parquet(
        keyed.withColumn("sort_key", _sort_key()), "captures"
    )
    capture_type = keyed.schema.simpleString()

    build_runs = partial(_build_sorted_runs, _sample_range_bounds(keyed, part_rows))
    runs = map_batches(
        keyed, build_runs, f"part long, piece array<{capture_type}>", run_rows
    )
    merged = runs.groupBy("part").applyInArrow(
        _merge_partition_runs, f"part long, rank long, capture {capture_type}"
    )
    merged = materialize_to_parquet(merged, "capture-index")

    partition_sizes = sorted(merged.groupBy("part").count().collect())
    offsets = zip(
        (part for part, _ in partition_sizes),
        prefix_sums([size for _, size in partition_sizes]).tolist(),
    )
    offsets = broadcast(spark.createDataFrame(list(offsets), "part long, start long"))
    indexed = merged.join(offsets, "part").select(
        "capture.*", (col("start") + col("rank")).alias("position")
    )
    first_positions = indexed.groupBy("url_key").agg(
        F.min("position").alias("capture_number")
    )
    joined = indexed.join(splittable(first_positions), "url_key").drop("sort_key")
    return joined.withColumn(
        "capture_number", col("position") - col("capture_number") + 1
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs with a loser tree. Ties are broken by run order.

    Each internal node stores the loser of its comparison, so the next item from the winning run needs
    only one comparison per tree level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    winners = [None] * num_runs + [read_next(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if num_runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run = winner


def _sort_key() -> Column:
    """Build a string key that sorts in index order. Archive URLs contain no spaces, so space is a safe delimiter."""
    page_id = coalesce(
        lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0"), lit("~")
    )
    offset = lpad(F.hex("offset"), 12, "0")
    return concat_ws(
        " ", "url_key", col("fetched_at").cast("string"), page_id, "file", offset
    )


def _sample_range_bounds(df: DataFrame, part_rows: int) -> np.ndarray:
    """Return the lower bound of every partition except the first, without collecting the sample to the driver."""
    row_count = df.count()
    num_partitions = min(
        max(
            math.ceil(row_count / part_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        _MAX_PARTITIONS,
    )
    sample = df.select("sort_key").filter(
        in_group_sample(
            num_partitions * _SAMPLES_PER_PARTITION, lit(row_count), "sort_key"
        )
    )
    ranges = sample.repartitionByRange(num_partitions, "sort_key").groupBy(
        spark_partition_id()
    )
    return np.array(
        sorted(min_key for _, min_key in ranges.agg(F.min("sort_key")).collect())[1:],
        object,
    )


def _build_sorted_runs(splitters: np.ndarray, captures: pa.RecordBatch) -> dict:
    sorted_batch = captures.sort_by("sort_key")
    partition_ids = np.searchsorted(
        splitters, sorted_batch["sort_key"].to_numpy(zero_copy_only=False), "right"
    )
    starts = np.flatnonzero(changes(partition_ids))
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(sorted_batch)), sorted_batch.to_struct_array()
    )
    return {"part": partition_ids[starts], "piece": runs}


def _merge_partition_runs(pieces: pa.Table) -> pa.Table:
    captures = pc.list_flatten(pieces["piece"])
    keys = pc.struct_field(captures, "sort_key").to_pylist()
    offsets = prefix_sums(pc.list_value_length(pieces["piece"]).to_numpy()).tolist()
    runs = [
        zip(keys[start:end], range(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]
    order = [index for _, index in merge_runs(runs)]
    partition_ids = pa.repeat(pieces["part"][0], len(order))
    return pa.table(
        {
            "part": partition_ids,
            "rank": np.arange(len(order)),
            "capture": captures.take(order),
        }
    )
