"""Benchmark contamination detection with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles. A document that contains enough of them must contain
one of the window's rarest, so only those are joined (Chaudhuri, Ganti and Kaushik, ICDE 2006). Length and
positional filters then prune candidates (Xiao et al., WWW 2008), and the rest are verified by exact comparison.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from wayfold.llm.corpus import digest, join_lookup, merge_spans, null_to_empty
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize_to_parquet

# Matches a word in lower-cased text: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter has at most this many rows of two integers, regardless of benchmark size.
_BLOOM_FILTER_SLOTS = 1 << 21


@dataclass(frozen=True)
class Contamination:
    """Result of ``find_benchmark_passages``.

    ``documents`` assigns each input row a ``row`` id. ``occurrences`` records that the words ``[start, end)``
    of a row match a ``window``, and ``item_windows`` maps each window to the items that contain it.
    """

    documents: DataFrame
    occurrences: DataFrame
    item_windows: DataFrame

    def report(self) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_words``, merged ``spans`` of matched words, and ``item_ids``."""
        spans = merge_spans(self.occurrences, "row").groupBy("row")
        spans = spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        items = (
            self.occurrences.select("row", "window")
            .distinct()
            .join(self.item_windows, "window")
        )
        items = items.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        joined = self.documents.join(spans, "row", "left").join(items, "row", "left")
        array_cols = (
            coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
        )
        return joined.select("doc_id", "n_words", *array_cols)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> Contamination:
    """Find every occurrence in ``docs`` of a window from a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. It matches where at
    least the fraction ``containment`` of its shingles appear at their expected offsets, so 1 requires an
    exact match. ASCII letters are lower-cased, and ASCII punctuation separates words.

    Null and empty texts have no words: such an item has no windows, and such a document is clean. Texts
    are never truncated. Each document row is evaluated independently, regardless of its id. Duplicate items
    count once, and an item with a null id produces matches but isn't listed in ``item_ids``. An empty
    benchmark yields no matches, and empty ``docs`` yields no rows.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    items = _explode_ngrams(
        benchmark.select("item_id", _tokenize("text").alias("words")),
        window_words,
        "window",
    )
    item_windows = materialize_to_parquet(
        items.select("item_id", "window").distinct(), "windows"
    )
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
    )
    window_shingles = _explode_ngrams(windows, shingle_words, "shingle").select(
        "window",
        "shingle",
        "offset",
        "width",
        size("words").alias("length"),
        col("runs").alias("size"),
        ceil(F.round(col("runs") * containment, 9)).alias("needed"),
    )
    window_shingles = materialize_to_parquet(window_shingles, "window-shingles")

    scanned = materialize_to_parquet(
        _bloom_filter_shingles(docs, window_shingles), "document-shingles"
    )
    documents = scanned.filter(col("document").isNotNull()).select(
        "document.*", "n_words"
    )
    postings = scanned.filter(col("shingle").isNotNull()).drop("document")
    candidates = _find_candidates(
        postings, _select_prefix_shingles(window_shingles, postings), window_words
    )
    return Contamination(
        documents,
        materialize_to_parquet(
            _verify_candidates(candidates, window_shingles, postings), "occurrences"
        ),
        item_windows,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_benchmark_passages`` finds no match."""
    contamination = find_benchmark_passages(docs, benchmark, **match_options)
    contaminated_digests = (
        contamination.documents.join(contamination.occurrences, "row", "left_semi")
        .select("digest")
        .distinct()
    )
    joined = join_lookup(
        docs,
        materialize_to_parquet(contaminated_digests, "contaminated"),
        digest=digest("text"),
    )
    return joined.filter(col("digest").isNull()).select("row.*")


def _tokenize(text_col: str) -> Column:
    lowered = translate(
        null_to_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, max_width: int, output_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``max_width`` words. Shorter non-empty arrays yield one n-gram."""
    with_width = df.filter(size("words") > 0).withColumn(
        "width", least(size("words"), lit(max_width))
    )
    with_count = with_width.withColumn("runs", size("words") - col("width") + 1)
    exploded = with_count.withColumn(
        "offset", explode(sequence(lit(0), col("runs") - 1))
    )
    return exploded.withColumn(
        output_col, array_join(F.slice("words", col("offset") + 1, col("width")), " ")
    )


def _bloom_slot_and_mask(shingle: Column) -> tuple[Column, Column]:
    """Return a shingle's slot in a blocked Bloom filter and its two-bit mask within that slot."""
    shingle_hash = xxhash64(shingle)
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(shingle_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 38)
    )
    return pmod(shingle_hash, lit(_BLOOM_FILTER_SLOTS)), first_bit.bitwiseOR(second_bit)


def _bloom_filter_shingles(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return shingles that pass the benchmark's Bloom filter and a row per document, in one shuffle-free scan of ``docs``."""
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [1]
    slot, mask = _bloom_slot_and_mask(col("shingle"))
    bloom_filter = window_shingles.groupBy(slot.alias("slot")).agg(
        bit_or(mask).alias("filled")
    )

    document = struct(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        digest("text").alias("digest"),
    )
    tokenized = docs.select(
        document.alias("document"), _tokenize("text").alias("words")
    )
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    position = col("position")
    n_words = size("words").cast("long")
    shingles = (
        when(
            position + width <= n_words,
            concat_ws(
                " ", *(get("words", position + offset) for offset in range(width))
            ),
        )
        for width in widths
    )
    doc_shingles = positions.select(
        "*", posexplode(array(*shingles)).alias("kind", "shingle")
    )
    doc_shingles = doc_shingles.join(
        broadcast(bloom_filter), slot == col("slot"), "left"
    )

    passes_filter = col("filled").isNotNull() & (col("filled").bitwiseAND(mask) == mask)
    is_first = (coalesce(position, lit(0)) == 0) & (col("kind") == 0)
    return doc_shingles.filter(is_first | passes_filter).select(
        "document.row",
        when(is_first, col("document")).alias("document"),
        n_words.alias("n_words"),
        "position",
        when(passes_filter, col("shingle")).alias("shingle"),
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, one more than a match is allowed to miss."""
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = window_shingles.join(
        splittable(frequencies), "shingle", "left"
    ).withColumn("rank", row_number().over(by_frequency))
    return ranked.filter(
        (col("rank") <= col("size") - col("needed") + 1) & col("frequency").isNotNull()
    )


def _find_candidates(
    postings: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Find candidate window starts by joining on prefix shingles and applying length and positional filters."""
    by_position = Window.partitionBy("row").orderBy("position")
    postings = postings.withColumns(
        {
            "known_before": count("*").over(
                by_position.rangeBetween(-window_words, -1)
            ),
            "known_after": count("*").over(by_position.rangeBetween(1, window_words)),
        }
    )
    offset = col("offset")
    start = col("position") - offset
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    max_overlap = (
        least("known_before", offset)
        + 1
        + least("known_after", col("size") - offset - 1)
    )
    candidates = postings.join(prefixes, "shingle").filter(
        in_bounds & (max_overlap >= col("needed"))
    )
    return candidates.select("row", "window", start.alias("start")).distinct()


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Keep the candidates where enough of the window's shingles appear at their expected positions."""
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", col("start") + col("offset")
    )
    matched = expected.join(postings, ["row", "position", "shingle"], "left_semi")
    match_counts = matched.groupBy("row", "window", "start", "length", "needed").agg(
        count("*").alias("present")
    )
    verified = match_counts.filter(col("present") >= col("needed"))
    return verified.select(
        "row", "window", "start", (col("start") + col("length")).alias("end")
    )
