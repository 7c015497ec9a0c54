"""Predefined corpus queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    transform,
)

from wayfold.llm import quality, search, warc
from wayfold.llm.captures import capture_histories
from wayfold.llm.decontamination import find_benchmark_passages
from wayfold.llm.jaccard import jaccard_join
from wayfold.llm.language import fit_language_model
from wayfold.llm.mixing import balanced_mixture
from wayfold.llm.passages import remove_repeated_passages
from wayfold.llm.pii import fit_pii_finder
from wayfold.llm.repeats import RepeatIndex
from wayfold.operators.sizing import ensure_min_parallelism
from wayfold.scratch import new_scratch_path
from wayfold.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, name))


def calibrated_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it was sampled.

    The mixture is half the size of the corpus, with flattened source, language and topic distributions.
    """
    docs = read_table(spark, data_dir, "documents")
    sampling_results = balanced_mixture(docs).draw(docs)
    return sampling_results.select(
        "row.doc_id",
        "row.source",
        "row.lang",
        "topic",
        col("tokens").alias("n_tokens"),
        col("rate").alias("probability"),
        (col("copies") > 0).alias("sampled"),
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are near duplicates of text in an earlier document.

    ``class_id`` is the earliest document transitively connected by verified matches, defaulting to the
    document itself. ``shares_passage`` is true both for a document that had a passage removed and for
    the source document that retains it.
    """
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "class_id",
        (col("is_source") | (size("removed") > 0)).alias("shares_passage"),
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "removed",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    classifier = quality.fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = ensure_min_parallelism(docs).select(
        "doc_id", fit_pii_finder(docs).spans("text").alias("spans")
    )
    pattern_matches = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_matches)).cast("long").alias("n_learned"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other vectors by inner product, quantizing in steps of 1/256."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``output``, then read back and index each page's record."""
    archive_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        archive_dir,
    )
    records = warc.resolve_revisits(
        capture_histories(warc.read_archives(spark, archive_dir, payloads=False))
    )
    index_columns = ("url_key", "fetched_at", "position", "capture_number")
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *index_columns,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    language = fit_language_model(docs.filter(~held_out)).identify("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        map_keys("found.shares").alias("languages"),
        map_values("found.shares").alias("shares"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    hits = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return hits.report().select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join(read_table(spark, data_dir, "documents")).members()


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeats of 200+ bytes, and a digest of the remaining text."""
    deduplicated = RepeatIndex(
        read_table(spark, data_dir, "documents")
    ).without_repeats()
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
