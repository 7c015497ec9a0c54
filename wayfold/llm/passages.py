"""Remove passages that are near-duplicates of a passage in an earlier document.

For a given hash function, every span that lies within a subtree of a text's Cartesian tree and contains
the subtree's root has that root as its MinHash. One compact window represents all of these spans, so each
text needs few windows (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large
Language Model Memorization Evaluation", SIGMOD 2023). Each window is joined to the earliest window with
the same MinHash. Candidate passages are verified where the intervals of enough hash functions overlap.

Partially removed passages are then looked up by a hash of the whole passage to resolve exact duplicates.
Any passage that still has removable words is compared with all earlier texts containing its rarest shingles,
so neither MinHash false negatives nor joining only the earliest window can leave part of a duplicate behind.

Only regions whose shingles mostly occur in other texts are processed. They are split into overlapping tiles
to keep row size independent of text length.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from wayfold.llm.arrays import (
    Ragged,
    cartesian_subtrees,
    changes,
    splitmix64,
    places,
    sliding_sum,
    pack_hash_positions,
)
from wayfold.llm.batches import map_batches, map_stream
from wayfold.llm.components import connected_components
from wayfold.llm.corpus import (
    DistinctTexts,
    in_group_sample,
    digest,
    join_lookup,
    merge_spans,
    nulls_last,
)
from wayfold.llm.counting import CountLookup, map_with_global_counts
from wayfold.llm.words import count_words, shingle_sets, text_shingles
from wayfold.operators.sizing import broadcast_if_small, splittable
from wayfold.scratch import materialize_to_parquet

_PASSAGES_PER_TILE = 256
_MAX_TRIAL_SOURCES = 16
_TILE_SCHEMA = (
    "text_id long, age long, origin long, shingles array<long>, counts array<long>"
)
_WINDOW_SCHEMA = "minhash long, tile long, age long, root int, first int, last int"
_PASSAGE_SCHEMA = "bag long, tile long, text_id long, age long, start long"


@dataclass(frozen=True)
class PassageRule:
    """Passages of ``words`` words match if the Jaccard similarity of their shingle multisets reaches ``threshold``.

    Candidates must collide on at least ``collisions`` of the ``hashes`` MinHash functions. These two settings
    control how much work is left for the rare-shingle search and do not affect recall.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    hashes: int = 8
    collisions: int = 4

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.shingle_words <= self.words):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a passage must hold a shingle."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def overlap(self) -> int:
        """The minimum number of shingles that two passages must share to match."""
        return math.ceil(
            round(2 * self.width * self.threshold / (1 + self.threshold), 9)
        )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that have a near-duplicate in a document with a smaller ID.

    Every removed word belongs to a passage that matches an earlier one. Within each such passage, all words from
    the first shared shingle to the last are removed. Duplicates within a single document are kept.

    Returns one row per input row with ``doc_id``, ``n_words``, the ``removed`` word spans (each with the
    ``source_id`` of an earlier matching document), ``is_source`` (whether duplicates of its text were removed
    elsewhere) and the remaining ``text``. ``class_id`` is the minimum document ID in its connected component,
    where documents are linked by verified matches or identical text.

    Null, empty and short texts are returned unchanged. Long texts are never truncated. Rows with the same ID,
    including duplicate rows, are not deduplicated against each other, and null IDs sort last.
    Empty input produces no rows.
    """
    texts = DistinctTexts(docs)
    tiles = map_with_global_counts(
        texts.rows.select(
            "text_id", "digest", "text", nulls_last("first_doc").alias("age")
        ),
        lambda rows: (
            shingle_sets(Ragged.from_bytes(rows["text"]), rule.shingle_words).values,
            None,
        ),
        partial(_build_tiles, rule),
        _TILE_SCHEMA,
    )
    tiles = materialize_to_parquet(
        tiles.withColumn("tile", monotonically_increasing_id()), "tiles"
    )

    candidates = _find_candidate_tiles(tiles, rule).join(tiles, "tile")
    matches = _verify_candidate_pairs(
        candidates, tiles, "shifts", partial(_find_aligned_spans, rule)
    )
    matches = matches.unionByName(_find_partially_removed_repeats(tiles, matches, rule))
    unresolved_tiles = tiles
    is_sampled = in_group_sample(_MAX_TRIAL_SOURCES, "count", "source_age")
    for source_filter in (is_sampled, ~is_sampled):
        unresolved_tiles = _with_unresolved_passages(unresolved_tiles, matches, rule)
        pairs = _pair_by_rare_shingles(unresolved_tiles, tiles, source_filter).join(
            unresolved_tiles, "tile"
        )
        matches = matches.unionByName(
            _verify_candidate_pairs(
                pairs, tiles, "starts", partial(_find_unaligned_spans, rule)
            )
        )
    return _apply_removal_plan(
        docs.select("doc_id", "text"),
        materialize_to_parquet(_build_removal_plan(texts, matches), "cuts"),
        rule,
    )


def _candidate_starts(rule: PassageRule, counts: Ragged) -> np.ndarray:
    """Return the start offsets of passages that share enough shingles with other texts to possibly match."""
    has_min_overlap = sliding_sum(counts.values > 1, rule.width) >= rule.overlap
    starts = np.flatnonzero(has_min_overlap)
    return starts[starts + rule.width <= counts.spread(counts.offsets[1:])[starts]]


def _build_tiles(rule: PassageRule, rows: pa.Table, counts_of: CountLookup) -> dict:
    shingles = text_shingles(Ragged.from_bytes(rows["text"]), rule.shingle_words)
    counts = counts_of(shingles.values)
    starts = _candidate_starts(rule, shingles.holding(counts))
    text_idx = shingles.owners()[starts]
    boundaries = np.flatnonzero(
        changes(text_idx)
        | changes((starts - shingles.offsets[text_idx]) // _PASSAGES_PER_TILE)
    )
    first = starts[boundaries]
    last = starts[boundaries + np.diff(boundaries, append=len(starts)) - 1]
    text_idx = text_idx[boundaries]
    # A compact window that starts in this tile can extend one passage past its end.
    margin = np.where(np.isin(last + 1, starts), rule.width, 0)
    shingle_indices = Ragged.ranges(
        first,
        np.minimum(last + rule.width + margin, shingles.offsets[text_idx + 1]) - first,
    )
    return {
        "text_id": rows["text_id"].take(text_idx),
        "age": rows["age"].take(text_idx),
        "origin": first - shingles.offsets[text_idx],
        "shingles": shingle_indices.holding(
            shingles.values[shingle_indices.values]
        ).to_lists(),
        "counts": shingle_indices.holding(counts[shingle_indices.values]).to_lists(),
    }


def _compact_windows(rule: PassageRule, tiles: pa.RecordBatch) -> dict:
    """Build windows per hash function. Passages starting from ``first`` to ``last`` have their MinHash at ``root``."""
    shingles = Ragged.from_lists(tiles["shingles"])
    counts = Ragged.from_lists(tiles["counts"]).values
    shingle_to_tile, windows = shingles.owners(), []
    for seed in range(rule.hashes):
        hashes = splitmix64(shingles.values.view(np.uint64), seed)
        root, start, end = cartesian_subtrees(shingles.holding(hashes), rule.width)
        first = np.maximum(start, root - rule.width + 1)
        last = np.minimum(root, end - rule.width)
        # Merge adjacent windows with the same MinHash, which recurs every few words in periodic text.
        is_new_window = (
            changes(hashes[root])
            | changes(shingle_to_tile[root])
            | (first > np.roll(last, 1) + 1)
        )
        root = root[is_new_window]
        first = first[is_new_window]
        last = last[np.roll(is_new_window, -1)]
        windows.append(
            np.stack([hashes[root].view(np.int64), root, first, last])[
                :, counts[root] > 1
            ]
        )
    minhash, root, first, last = np.concatenate(windows, axis=1)
    tile_idx = shingle_to_tile[root]
    tile_offsets = shingles.offsets[tile_idx]
    return {
        "minhash": minhash,
        "tile": tiles["tile"].take(tile_idx),
        "age": tiles["age"].take(tile_idx),
        "root": root - tile_offsets,
        "first": first - tile_offsets,
        "last": last - tile_offsets,
    }


def _find_candidate_tiles(tiles: DataFrame, rule: PassageRule) -> DataFrame:
    """Find tiles where a passage shares enough MinHashes with an earlier ``source``, and their alignment ``shifts``."""
    windows = materialize_to_parquet(
        map_batches(tiles, partial(_compact_windows, rule), _WINDOW_SCHEMA, 256),
        "compact-windows",
    )
    earliest = windows.groupBy("minhash").agg(
        F.min(struct("age", "tile", "root")).alias("earliest")
    )
    collisions = windows.join(splittable(earliest), "minhash").filter(
        col("earliest.age") < col("age")
    )
    endpoints = collisions.select(
        "tile",
        col("earliest.tile").alias("source"),
        (col("earliest.root") - col("root")).alias("shift"),
        stack(lit(2), "first", lit(1), col("last") + 1, lit(-1)).alias("at", "change"),
    )
    sweep_window = Window.partitionBy("tile", "source").orderBy("at")
    candidates = endpoints.withColumn(
        "open", F.sum("change").over(sweep_window)
    ).filter(col("open") >= rule.collisions)
    return candidates.groupBy("tile", "source").agg(
        collect_set("shift").alias("shifts")
    )


def _with_spans(tiles: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    removed_spans = matches.groupBy("tile").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return tiles.join(removed_spans, "tile", how)


def _count_removed_shingles(
    rule: PassageRule, tiles: pa.RecordBatch, shingles: Ragged
) -> np.ndarray:
    """For the passage at each start offset, count the shingles covered by its tile's ``spans``."""
    start, end = (field.to_numpy() for field in tiles["spans"].flatten().flatten())
    batch_offsets = (shingles.offsets[:-1] - tiles["origin"].to_numpy())[
        tiles["spans"].value_parent_indices()
    ]
    is_removed = np.zeros(len(shingles.values), bool)
    is_removed[
        Ragged.ranges(
            start + batch_offsets, end - start - rule.shingle_words + 1
        ).values
    ] = True
    return sliding_sum(is_removed, rule.width)


def _removable_word_mask(
    rule: PassageRule, tiles: pa.RecordBatch, counts: Ragged, starts: np.ndarray
) -> np.ndarray:
    """For each passage at ``starts``, flag the remaining words between its first and last shared shingle."""
    word_padding = (rule.shingle_words - 1) * np.arange(len(tiles) + 1)
    word_offsets = counts.offsets + word_padding
    start, end = (field.to_numpy() for field in tiles["spans"].flatten().flatten())
    batch_offsets = (word_offsets[:-1] - tiles["origin"].to_numpy())[
        tiles["spans"].value_parent_indices()
    ]
    is_remaining = np.ones(word_offsets[-1], bool)
    is_remaining[Ragged.ranges(start + batch_offsets, end - start).values] = False
    first, last = _first_and_last_indices(
        sliding_window_view(counts.values > 1, rule.width)[starts]
    )
    word_idx = np.arange(rule.words)
    in_shared_range = (word_idx >= first) & (word_idx < last + rule.shingle_words)
    return (
        in_shared_range
        & sliding_window_view(is_remaining, rule.words)[
            starts + word_padding[counts.owners()[starts]]
        ]
    )


def _first_and_last_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last true value in each row, as column vectors."""
    return (
        mask.argmax(axis=1)[:, None],
        mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)[:, None],
    )


def _select_rare_shingles(
    rule: PassageRule,
    counts: np.ndarray,
    starts: np.ndarray,
    removable_mask: np.ndarray,
) -> np.ndarray:
    """Select shingles per passage so that any match removing a word in ``removable_mask`` contains at least one.

    Three sets qualify: the rarest shingles (one more than the allowed mismatches), the shingles from the first
    removable word onward, and those up to the last removable word. The set with the lowest total document frequency
    is used, so that the edge of a common passage isn't joined to every text containing that passage.
    """
    packed_counts = sliding_window_view(
        pack_hash_positions(counts.view(np.uint64) << 32), rule.width
    )[starts]
    max_mismatches, positions, (first, last) = (
        rule.width - rule.overlap,
        np.arange(rule.width),
        _first_and_last_indices(removable_mask),
    )
    rarest_mask = (
        packed_counts
        <= np.partition(packed_counts, max_mismatches, axis=1)[:, max_mismatches, None]
    )
    candidate_masks = np.stack(
        [rarest_mask, positions + rule.shingle_words > first, positions <= last]
    )
    other_text_counts = sliding_window_view(counts - 1, rule.width)[starts]
    best_mask_idx = np.argmin(
        [other_text_counts.sum(axis=1, where=mask) for mask in candidate_masks], axis=0
    )
    return places(packed_counts[candidate_masks[best_mask_idx, np.arange(len(starts))]])


def _with_unresolved_passages(
    tiles: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return tiles that still have removable words after ``matches``, with passage ``starts`` and ``rare`` shingles."""
    schema = f"{_TILE_SCHEMA}, tile long, starts array<int>, rare array<long>"
    unresolved_tiles = map_batches(
        _with_spans(tiles, matches, "left"),
        partial(_find_unresolved_passages, rule),
        schema,
        128,
    )
    return materialize_to_parquet(unresolved_tiles, "unsettled-tiles")


def _find_unresolved_passages(rule: PassageRule, tiles: pa.RecordBatch) -> dict:
    shingles = Ragged.from_lists(tiles["shingles"])
    counts = Ragged.from_lists(tiles["counts"])
    candidates = _candidate_starts(rule, counts)
    candidates = candidates[
        _count_removed_shingles(rule, tiles, shingles)[candidates] < rule.width
    ]
    is_start, is_rare = np.zeros((2, len(shingles.values)), bool)
    if len(candidates):
        removable_mask = _removable_word_mask(rule, tiles, counts, candidates)
        has_removable_words = removable_mask.any(axis=1)
        candidates = candidates[has_removable_words]
        removable_mask = removable_mask[has_removable_words]
        is_start[candidates] = is_rare[
            _select_rare_shingles(rule, counts.values, candidates, removable_mask)
        ] = True
    starts = shingles.holding(shingles.positions()).keep(is_start)
    rare_shingles, _ = shingles.keep(is_rare & (counts.values > 1)).tally()
    columns = dict(zip(tiles.schema.names, tiles.columns)) | {
        "starts": starts.to_lists(),
        "rare": rare_shingles.to_lists(),
    }
    return {name: column.filter(starts.sizes > 0) for name, column in columns.items()}


def _pair_by_rare_shingles(
    unresolved_tiles: DataFrame, tiles: DataFrame, source_filter: Column
) -> DataFrame:
    """Join ``unresolved_tiles`` on their rare shingles to earlier tiles that satisfy ``source_filter``."""
    probes = unresolved_tiles.select("tile", "age", explode("rare").alias("shingle"))
    postings = map_batches(
        tiles, _postings, "shingle long, count long, source long, source_age long", 128
    )
    pairs = probes.join(postings.filter(source_filter), "shingle").filter(
        col("source_age") < col("age")
    )
    return pairs.select("tile", "source").distinct()


def _postings(tiles: pa.RecordBatch) -> dict:
    """Build inverted index entries for each tile's distinct shingles that also occur in other texts."""
    shingles = Ragged.from_lists(tiles["shingles"])
    counts = Ragged.from_lists(tiles["counts"]).values
    order = np.argsort(shingles.values, kind="stable")
    tile_idx = shingles.owners()[order]
    keep_mask = (changes(shingles.values[order]) | changes(tile_idx)) & (
        counts[order] > 1
    )
    order = order[keep_mask]
    tile_idx = tile_idx[keep_mask]
    return {
        "shingle": shingles.values[order],
        "count": counts[order],
        "source": tiles["tile"].take(tile_idx),
        "source_age": tiles["age"].take(tile_idx),
    }


def _find_partially_removed_repeats(
    tiles: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passages only partially covered by ``matches`` whose exact shingle multiset occurs in an earlier text.

    Each passage is joined only to the earliest occurrence of its multiset, regardless of how often it occurs.
    """
    matched_tiles = _with_spans(tiles, matches, "inner")
    partial_passages = materialize_to_parquet(
        map_batches(
            matched_tiles, partial(_shared_passages, rule, True), _PASSAGE_SCHEMA, 128
        ),
        "remnants",
    )
    occurrences = map_batches(
        tiles, partial(_shared_passages, rule, False), _PASSAGE_SCHEMA, 128
    )
    occurrences = occurrences.join(
        broadcast_if_small(partial_passages.select("bag")), "bag", "left_semi"
    )
    source_aggs = F.min("age").alias("source_id"), min_by("text_id", "age").alias(
        "source_text"
    )
    earliest = occurrences.groupBy("bag").agg(*source_aggs)
    duplicates = partial_passages.join(splittable(earliest), "bag").filter(
        col("source_id") < col("age")
    )
    return materialize_to_parquet(
        duplicates.withColumn("end", col("start") + rule.words).drop("bag", "age"),
        "passages",
    )


def _shared_passages(
    rule: PassageRule, partly_lost: bool, tiles: pa.RecordBatch
) -> dict:
    """Return passages whose shingles all occur in other texts, keyed by the sum of their shingle hashes (``bag``)."""
    shingles = Ragged.from_lists(tiles["shingles"])
    counts = Ragged.from_lists(tiles["counts"])
    starts = _candidate_starts(rule, counts)
    starts = starts[sliding_sum(counts.values > 1, rule.width)[starts] == rule.width]
    if partly_lost:
        removed_counts = _count_removed_shingles(rule, tiles, shingles)[starts]
        starts = starts[(removed_counts > 0) & (removed_counts < rule.width)]
    tile_idx = shingles.owners()[starts]
    return {
        "bag": sliding_sum(shingles.values, rule.width)[starts],
        "tile": tiles["tile"].take(tile_idx),
        "text_id": tiles["text_id"].take(tile_idx),
        "age": tiles["age"].take(tile_idx),
        "start": starts
        - shingles.offsets[tile_idx]
        + tiles["origin"].to_numpy()[tile_idx],
    }


def _verify_candidate_pairs(
    pairs: DataFrame, tiles: DataFrame, hint_col: str, find_spans: Callable
) -> DataFrame:
    """Apply ``find_spans`` to each tile pair's shingles and ``hint_col`` value, returning the matching word spans."""
    sources = tiles.select(
        col("tile").alias("source"),
        col("text_id").alias("source_text"),
        col("age").alias("source_id"),
        col("shingles").alias("source_shingles"),
    )
    id_cols = ("tile", "text_id", "source_text", "source_id")

    def verify_pairs(rows: Iterable[tuple]) -> Iterator[tuple]:
        for origin, shingles, source_shingles, hints, *id_values in rows:
            for start, end in find_spans(shingles, source_shingles, hints):
                yield *id_values, origin + start, origin + end

    joined = pairs.join(sources, "source").select(
        "origin", "shingles", "source_shingles", hint_col, *id_cols
    )
    return materialize_to_parquet(
        map_stream(
            joined,
            verify_pairs,
            ", ".join(f"{name} long" for name in (*id_cols, "start", "end")),
        ),
        "passages",
    )


def _find_aligned_spans(
    rule: PassageRule, own: np.ndarray, other: np.ndarray, shifts: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans of passages with enough position-wise shingle matches in ``other`` at one of the ``shifts``."""
    is_match, is_shared = np.zeros((2, len(own)), bool)
    for shift in shifts.tolist():
        start = max(0, -shift)
        end = min(len(own), len(other) - shift)
        if end - start >= rule.width:
            is_equal = own[start:end] == other[start + shift : end + shift]
            is_match[start : end - rule.width + 1] |= (
                sliding_sum(is_equal, rule.width) >= rule.overlap
            )
            is_shared[start:end] |= is_equal
    return _merge_passage_spans(rule, np.flatnonzero(is_match), is_shared)


def _find_unaligned_spans(
    rule: PassageRule, own: np.ndarray, other: np.ndarray, starts: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans of the passages at ``starts`` that match any passage in ``other``.

    Each passage is encoded as a binary vector with one entry for the first, second, ... occurrence of each shared
    shingle. A single matrix product then gives the multiset intersection size for every pair of passages.
    """
    unique_shingles, codes = np.unique(
        np.concatenate([own, other]), return_inverse=True
    )
    own, other = codes[: len(own)], codes[len(own) :]
    shared_counts = np.minimum(
        *(np.bincount(side, minlength=len(unique_shingles)) for side in (own, other))
    ).clip(max=rule.width)
    own_eligible, other_eligible = (
        sliding_sum(shared_counts[side] > 0, rule.width) >= rule.overlap
        for side in (own, other)
    )
    starts = starts[own_eligible[starts]]
    if shared_counts.sum() < rule.overlap or not len(starts):
        return []
    shared_codes = np.flatnonzero(shared_counts)
    occurrence_ranks = Ragged.ranges(
        np.ones_like(shared_codes), shared_counts[shared_codes]
    )

    def encode_passages(side: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        prefix_counts = np.cumsum(
            np.append(-1, side) == shared_codes[:, None], axis=1, dtype=np.int32
        )
        return (
            occurrence_ranks.spread(
                prefix_counts[:, offsets + rule.width] - prefix_counts[:, offsets]
            )
            >= occurrence_ranks.values[:, None]
        ).astype(np.float32)

    overlaps = encode_passages(own, starts).T @ encode_passages(
        other, np.flatnonzero(other_eligible)
    )
    return _merge_passage_spans(
        rule,
        starts[overlaps.max(axis=1, initial=0) >= rule.overlap],
        shared_counts[own] > 0,
    )


def _merge_passage_spans(
    rule: PassageRule, starts: np.ndarray, is_shared: np.ndarray
) -> list[tuple[int, int]]:
    """Merge the passages at ``starts`` and trim each span to its first and last shared shingle."""
    runs = (
        np.split(starts, np.flatnonzero(np.diff(starts) > rule.width) + 1)
        if len(starts)
        else ()
    )
    shared_indices = (
        run[0] + np.flatnonzero(is_shared[run[0] : run[-1] + rule.width])
        for run in runs
    )
    return [
        (indices[0], indices[-1] + rule.shingle_words) for indices in shared_indices
    ]


def _assign_duplicate_classes(texts: DistinctTexts, matches: DataFrame) -> DataFrame:
    """Assign each text in ``matches`` a ``class_id``, the minimum document ID in its connected component."""
    edges = materialize_to_parquet(
        matches.select(
            col("text_id").alias("a"), col("source_text").alias("b")
        ).distinct(),
        "links",
    )
    members = connected_components(edges).withColumnRenamed("node", "text_id")
    class_ids = (
        members.join(texts.rows, "text_id")
        .groupBy("component")
        .agg(F.min("first_doc").alias("class_id"))
    )
    return members.join(splittable(class_ids), "component").select(
        "text_id", "class_id"
    )


def _build_removal_plan(texts: DistinctTexts, matches: DataFrame) -> DataFrame:
    """Return one row per text that has spans to remove, is the source of a match or has exact duplicates."""
    spans = merge_spans(
        matches, "text_id", [F.min("source_id").alias("source_id")]
    ).groupBy("text_id")
    spans = spans.agg(
        sort_array(collect_list(struct("start", "end", "source_id"))).alias("spans")
    )
    source_texts = matches.select(
        col("source_text").alias("text_id"), lit(True).alias("lends")
    ).distinct()
    joined = texts.rows.join(spans, "text_id", "left").join(
        source_texts, "text_id", "left"
    )
    affected_texts = joined.filter(
        col("spans").isNotNull() | col("lends") | (col("copies") > 1)
    )
    texts_with_classes = affected_texts.join(
        _assign_duplicate_classes(texts, matches), "text_id", "left"
    )
    return texts_with_classes.select(
        "digest", "first_doc", "last_doc", "spans", "lends", "class_id"
    )


def _apply_removal_plan(
    docs: DataFrame, removal_plan: DataFrame, rule: PassageRule
) -> DataFrame:
    annotated_docs = join_lookup(docs, removal_plan, digest=digest("text")).withColumn(
        "n_words", count_words("row.text")
    )
    has_passage = col("n_words") >= rule.words
    doc_order = nulls_last("row.doc_id")
    is_duplicate = coalesce(has_passage & (col("first_doc") < doc_order), lit(False))
    is_source = ~is_duplicate & coalesce(
        "lends", has_passage & (col("last_doc") > doc_order), lit(False)
    )
    full_span = struct(
        lit(0).alias("start"),
        col("n_words").alias("end"),
        col("first_doc").alias("source_id"),
    )
    removed_spans = when(is_duplicate, array(full_span)).otherwise(
        coalesce("spans", array())
    )
    class_id = coalesce(
        "class_id", when(has_passage, col("first_doc")), "row.doc_id"
    ).alias("class_id")
    annotated_docs = annotated_docs.select(
        "row.*",
        "n_words",
        removed_spans.alias("removed"),
        is_source.alias("is_source"),
        class_id,
    )

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend("removed.end", 0)
        ends = array_append("removed.start", col("n_words"))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    # Wrap the words in a single-element array so the text is tokenized once rather than once per span.
    deduplicated_text = transform(
        array(regexp_extract_all("text", lit(r"(?:^\s*)?\S+\s*"), 0)),
        join_remaining_words,
    )[0]
    text = when(size("removed") > 0, deduplicated_text).otherwise(col("text"))
    return annotated_docs.select(
        "doc_id", "n_words", "removed", "is_source", text.alias("text"), "class_id"
    )
