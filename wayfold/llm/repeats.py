"""Exact substring deduplication: find or remove all occurrences of maximal repeats.

No task builds a suffix array of the whole corpus. Each minimum-length window is assigned an anchor (a
minimizer): the smallest hash among its short substrings. A repeat is owned by its smallest anchor.
Ownership depends only on content, so all occurrences of a repeat are shuffled to the same anchor group,
each with as much surrounding text as the anchor can own at that site. ``suffixes`` then finds the repeats
in each group. An anchor that occurs once cannot be part of a repeat, so only repeated text is shuffled.

An anchor whose group would be too large for one task is a hot key, flagged as ``crowded``. It ranks after
all other anchors, so it only owns repeats made up entirely of crowded text, such as boilerplate shared by
tens of thousands of distinct texts or long periodic runs. These repeats are found by counting and are
reported as overlapping minimum-length windows.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    md5,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)

from wayfold.llm.arrays import (
    Ragged,
    cartesian_subtrees,
    changes,
    splitmix64,
    places,
    sliding_min,
    pack_hash_positions,
)
from wayfold.llm.batches import map_stream
from wayfold.llm.corpus import (
    DistinctTexts,
    digest,
    join_lookup,
    merge_spans,
    null_to_empty,
)
from wayfold.llm.counting import CountLookup, map_with_global_counts
from wayfold.llm.suffixes import AnchorSite, longest_repeats, find_maximal_repeats
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize_to_parquet

_SITE_SCHEMA = (
    "anchor long, crowded boolean, copied boolean, text_id long, at int, "
    "min_before int, max_before int, min_after int, max_after int, cut int, excerpt binary"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_UNIQUE, _REPEATED, _CROWDED = range(3)


class RepeatIndex:
    """Index of substrings of at least ``min_bytes`` that occur more than once in the documents' UTF-8 bytes.

    Occurrences may overlap or fall within the same document, but never cross a document boundary. Null
    text is treated as empty, and text shorter than ``min_bytes`` has no repeats. Texts are never truncated.
    Each row is a separate document regardless of its id, so a duplicate row counts as repeated text.
    Empty input produces empty output.

    ``group_kib`` is the approximate limit on the text, in KiB, that one anchor can send to a task. It
    controls how ``groups`` reports very frequent text, but not which bytes count as repeated.
    """

    def __init__(self, docs: DataFrame, min_bytes: int = 200, group_kib: int = 1 << 16):
        if min_bytes < 1:
            raise ValueError("A repeat has at least one byte.")
        self._docs = docs.select("doc_id", "text")
        self._min_bytes = min_bytes
        self._texts = DistinctTexts(docs)
        sites = map_with_global_counts(
            self._texts.rows.select(
                "text_id", "digest", "text", (col("copies") > 1).alias("copied")
            ),
            partial(_weighted_anchors, min_bytes),
            partial(_sites, min_bytes, group_kib),
            _SITE_SCHEMA,
        )
        self._sites = materialize_to_parquet(sites, "anchor-sites")

    def groups(self) -> DataFrame:
        """Return one row per repeat occurrence: ``repeat_id``, ``length``, ``maximal``, ``doc_id`` and ``start``.

        A repeat is maximal if extending it by one byte in either direction loses an occurrence. ``maximal``
        is false for the minimum-length windows that represent crowded text.
        """
        schema = "first_text long, first_start long, length long, text_ids array<long>, starts array<long>"
        repeats = map_stream(
            self._by_anchor(), partial(_list_repeats, self._min_bytes), schema, size=64
        )
        repeat_id = md5(concat_ws(":", "first_text", "first_start", "length")).alias(
            "repeat_id"
        )
        occurrences = inline(arrays_zip("text_ids", "starts")).alias("text_id", "start")
        maximal_repeats = repeats.select(
            repeat_id, "length", lit(True).alias("maximal"), occurrences
        )

        sites, windows = self._crowded()
        crowded_repeats = sites.join(windows, "excerpt_id").select(
            lower(F.hex("string_id")).alias("repeat_id"),
            lit(self._min_bytes).alias("length"),
            lit(False).alias("maximal"),
            "text_id",
            (col("origin") + col("start")).alias("start"),
        )
        doc_repeats = self._texts.per_document(
            maximal_repeats.unionByName(crowded_repeats), "inner"
        )
        return doc_repeats.select("repeat_id", "length", "maximal", "doc_id", "start")

    def without_repeats(self) -> DataFrame:
        """Remove all occurrences of every repeat, including the first.

        Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (sorted, merged byte spans) and
        ``kept`` (the remaining bytes). ``kept`` is binary because a span may split a multibyte character.
        """
        covered = map_stream(
            self._by_anchor(),
            partial(_find_covered_spans, self._min_bytes),
            "text_id long, start long, end long",
        )
        sites, windows = self._crowded()
        crowded_spans = sites.join(
            splittable(merge_spans(windows, "excerpt_id")), "excerpt_id"
        ).select("text_id", col("origin") + col("start"), col("origin") + col("end"))
        spans = merge_spans(covered.union(crowded_spans), "text_id")
        spans = spans.groupBy("text_id").agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed")
        )
        spans = materialize_to_parquet(
            spans.join(self._texts.rows.select("text_id", "digest"), "text_id").drop(
                "text_id"
            ),
            "repeats",
        )

        docs_with_spans = join_lookup(self._docs, spans, digest=digest("text")).select(
            "row.doc_id",
            null_to_empty("row.text").cast("binary").alias("bytes"),
            coalesce("removed", array().cast(_SPANS_TYPE)).alias("removed"),
        )
        n_bytes = F.length("bytes").cast("long")
        starts = array_prepend("removed.end", 0)
        ends = array_append("removed.start", n_bytes)
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring("bytes", start + 1, end - start).cast(
                "string"
            ),
        )
        remaining_bytes = array_join(gaps, "").cast("binary")
        return docs_with_spans.select(
            "doc_id", n_bytes.alias("n_bytes"), "removed", remaining_bytes.alias("kept")
        )

    def _by_anchor(self) -> DataFrame:
        sites = self._sites.filter(~col("crowded")).select(
            "anchor", "copied", *AnchorSite._fields
        )
        return sites.repartition("anchor").sortWithinPartitions(
            "anchor", "text_id", "at"
        )

    def _crowded(self) -> tuple[DataFrame, DataFrame]:
        """Return the locations of crowded excerpts and the repeated minimum-length windows within each excerpt."""
        sites = self._sites.filter("crowded").withColumn(
            "excerpt_id", unhex(sha2("excerpt", 256)).substr(1, 16)
        )
        occurrence_count = F.sum(col("copied").cast("long") + 1).alias("times")
        excerpts = sites.groupBy("excerpt_id", "excerpt").agg(occurrence_count)
        starts = excerpts.withColumn(
            "start", explode(sequence(lit(0), F.length("excerpt") - self._min_bytes))
        )
        window_hash = unhex(
            sha2(substring("excerpt", col("start") + 1, self._min_bytes), 256)
        ).substr(1, 16)
        windows = starts.select(
            "excerpt_id", "start", "times", window_hash.alias("string_id")
        )
        repeated_hashes = (
            windows.groupBy("string_id")
            .agg(F.sum("times").alias("times"))
            .filter(col("times") > 1)
        )
        windows = windows.join(splittable(repeated_hashes), "string_id", "left_semi")
        return (
            sites.select(
                "excerpt_id", "text_id", (col("at") - col("cut")).alias("origin")
            ),
            windows.withColumn("end", col("start") + self._min_bytes),
        )


@dataclass(frozen=True)
class _AnchorRuns:
    """Per-text runs ``[start, end)`` of window start positions that share the anchor at byte offset ``at``."""

    anchors: Ragged
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _find_anchor_runs(texts: Ragged, min_bytes: int) -> _AnchorRuns:
    hashes, width = texts.values.astype(np.uint64), 1
    while 6 * width <= min_bytes:
        hashes = (
            hashes[:-width] * (splitmix64(np.array([width], np.uint64)) | 1)
            + hashes[width:]
        )
        width *= 2
    hashes = splitmix64(hashes)
    minimizers = sliding_min(pack_hash_positions(hashes), min_bytes - width + 1)

    is_run_start = changes(minimizers)
    is_run_start[texts.offsets[texts.offsets < len(is_run_start)]] = True
    start = np.flatnonzero(is_run_start)
    text_end = texts.offsets[np.searchsorted(texts.offsets, start, "right")]
    end = np.minimum(
        start + np.diff(start, append=len(minimizers)), text_end - min_bytes + 1
    )
    start, end = start[start < end], end[start < end]
    pos = places(minimizers[start])
    return _AnchorRuns(
        Ragged(splitmix64(hashes[pos]), np.searchsorted(start, texts.offsets)),
        pos,
        start,
        end,
    )


def _estimate_anchor_weights(runs: _AnchorRuns) -> np.ndarray:
    """Estimate the KiB that each anchor occurrence would add to its group, with a minimum of 1."""
    _, first_run, end_run = cartesian_subtrees(runs.anchors)
    return 1 + (runs.end[end_run - 1] - runs.start[first_run]) // 1024


def _weighted_anchors(min_bytes: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs = _find_anchor_runs(Ragged.from_bytes(rows["text"]), min_bytes)
    return runs.anchors.values, _estimate_anchor_weights(runs)


def _sites(
    min_bytes: int, group_kib: int, rows: pa.Table, counts_of: CountLookup
) -> dict:
    """Return the occurrences of repeated anchors, each with the excerpt in which it is the smallest anchor."""
    texts = Ragged.from_bytes(rows["text"])
    runs = _find_anchor_runs(texts, min_bytes)
    anchors = runs.anchors.values
    text_idx = runs.anchors.owners()
    copied = rows["copied"].to_numpy()[text_idx]
    totals = counts_of(anchors)
    kind = np.select(
        [(totals == _estimate_anchor_weights(runs)) & ~copied, totals > group_kib],
        [_UNIQUE, _CROWDED],
        _REPEATED,
    )
    is_crowded = kind == _CROWDED

    run_idx, first_run, end_run = cartesian_subtrees(
        runs.anchors.holding(kind.astype(np.uint64) << 62 | anchors >> 2)
    )
    first_run = np.where(is_crowded, run_idx, first_run)
    last_run = np.where(is_crowded, run_idx, end_run - 1)
    left = runs.start[first_run]
    right = runs.end[last_run] - 1 + min_bytes
    text_start = texts.offsets[text_idx]
    text_end = texts.offsets[text_idx + 1]
    excerpt_start = np.maximum(left - ~is_crowded, text_start)
    excerpt_end = np.minimum(right + ~is_crowded, text_end)
    # In periodic text, a site's span is nested in that of the anchor's previous site, so reuse that excerpt.
    is_nested = (
        ~is_crowded
        & (first_run > runs.anchors.offsets[text_idx])
        & (anchors[first_run - 1] == anchors)
    )
    excerpt_end[is_nested] = excerpt_start[is_nested]

    columns = {
        "anchor": anchors.view(np.int64),
        "crowded": is_crowded,
        "copied": copied,
        "text_id": rows["text_id"].to_numpy()[text_idx],
        "at": runs.at - text_start,
        "min_before": runs.at - runs.end + 1,
        "max_before": runs.at - left,
        "min_after": runs.start + min_bytes - runs.at,
        "max_after": right - runs.at,
        "cut": runs.at - excerpt_start,
    }
    repeated = kind != _UNIQUE
    data = texts.values.tobytes()
    excerpts = [
        data[start:end]
        for start, end in zip(
            excerpt_start[repeated].tolist(), excerpt_end[repeated].tolist()
        )
    ]
    return {name: values[repeated] for name, values in columns.items()} | {
        "excerpt": excerpts
    }


def _group_sites_by_anchor(rows: Iterable[tuple]) -> Iterator[list[AnchorSite]]:
    """Yield each anchor's sites. Sites in duplicated texts are listed twice, which is enough to form a repeat."""
    for _, group in itertools.groupby(rows, itemgetter(0)):
        sites = []
        for row in group:
            copied, site = row[1], AnchorSite._make(row[2:])
            if not site.excerpt:
                site = site._replace(
                    excerpt=sites[-1].excerpt,
                    cut=sites[-1].cut + site.at - sites[-1].at,
                )
            sites += [site] * (1 + copied)
        if len(sites) > 1:
            yield sites


def _list_repeats(min_bytes: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for sites in _group_sites_by_anchor(rows):
        for before, order, intervals in find_maximal_repeats(sites, min_bytes):
            for length, first, end in intervals:
                occurrences = sorted(
                    {
                        (sites[idx].text_id, sites[idx].at - before)
                        for idx in order[first:end]
                    }
                )
                yield *occurrences[0], length, *zip(*occurrences)


def _find_covered_spans(min_bytes: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the byte span covered by each site's maximal repeats. All contain the anchor, so it is contiguous."""
    for sites in _group_sites_by_anchor(rows):
        extents = {}
        for repeats in find_maximal_repeats(sites, min_bytes):
            for site_idx, length in longest_repeats(repeats):
                before, after = extents.get(site_idx, (0, 0))
                extents[site_idx] = max(before, repeats.before), max(
                    after, length - repeats.before
                )
        for site_idx, (before, after) in extents.items():
            yield sites[site_idx].text_id, sites[site_idx].at - before, sites[
                site_idx
            ].at + after
