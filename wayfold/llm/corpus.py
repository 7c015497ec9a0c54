"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from wayfold.operators.sizing import broadcast_if_small
from wayfold.scratch import materialize_to_parquet

_MAX_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(null_to_empty(text), 256))


def nulls_last(row_id: Column | str) -> Column:
    """Return a sort key that orders null ids last."""
    return coalesce(row_id, lit(_MAX_ID))


def in_group_sample(
    sample_size: int, group_size: Column | str, key: Column | str
) -> Column:
    """Return a hash-based predicate that selects about ``sample_size`` rows per group, or all of a smaller group."""
    return pmod(xxhash64(key), lit(1 << 40)) < try_divide(
        lit(sample_size << 40), group_size
    )


def sample_by_hash(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows for model fitting, based on a hash of ``key``."""
    sampled = df.filter(in_group_sample(max_rows, lit(df.count()), key))
    return sampled.orderBy(xxhash64(*df.columns)).limit(max_rows)


class DistinctTexts:
    """Deduplicated document texts, so each text is processed once however many duplicates it has.

    ``rows`` has a unique ``text_id``, the ``text`` (empty for null), its ``digest``, the number of
    ``copies``, and ``first_doc`` and ``last_doc``, the minimum and maximum ``doc_id`` with that text.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs.select(
            "doc_id",
            null_to_empty("text").alias("text"),
            digest("text").alias("digest"),
        )
        texts = self._docs.groupBy("digest").agg(
            first("text").alias("text"),
            count("*").alias("copies"),
            F.min("doc_id").cast("long").alias("first_doc"),
            F.max(nulls_last("doc_id")).alias("last_doc"),
        )
        self.rows = materialize_to_parquet(
            texts.withColumn("text_id", monotonically_increasing_id()), "texts"
        )

    def per_document(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results``, keyed by ``text_id``, back to every ``doc_id`` with that text."""
        id_mapping = self._docs.select("doc_id", "digest").join(
            self.rows.select("digest", "text_id"), "digest"
        )
        return id_mapping.drop("digest").join(results, "text_id", how).drop("text_id")


def join_lookup(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, nesting the columns of ``df`` in a ``row`` struct.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression over ``df``. The join is null-safe.
    """
    packed = df.select(
        struct("*").alias("row"),
        *(expr.alias(f"own_{name}") for name, expr in join_keys.items()),
    )
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"own_{name}")) for name in join_keys)
    )
    return packed.join(broadcast_if_small(lookup_df), join_condition, "left").select(
        "row", *lookup_df.columns
    )


def merge_spans(
    spans: DataFrame, key: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per ``key``, computing ``extra_aggs`` per merged span."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    islands = spans.withColumn("opens", island_start).withColumn(
        "start", F.max("opens").over(window)
    )
    return islands.groupBy(key, "start").agg(F.max("end").alias("end"), *extra_aggs)
