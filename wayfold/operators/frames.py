"""Generic DataFrame operators for filtering, unioning, deduplicating, counting and numbering rows."""

import json
import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wayfold.functions.clock import DAY, add_seconds, timestamp_literal
from wayfold.scratch import materialize


def filter_trip(points: DataFrame, trip: str) -> DataFrame:
    """Return the rows of a single trip."""
    return points.filter(col("trip") == trip)


def filter_day(points: DataFrame, day: date | str) -> DataFrame:
    """Filter ``time`` to one calendar day, using a range predicate that can be pushed down to Parquet."""
    day_start = timestamp_literal(str(day))
    return points.filter(
        (col("time") >= day_start) & (col("time") < add_seconds(day_start, DAY))
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. The explicit null checks enable predicate pushdown."""
    return rows.filter(
        reduce(operator.and_, [col(name).isNotNull() for name in rows.columns])
    ).dropna()


def with_prefix(rows: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Rename ``columns`` by prepending ``prefix``."""
    return rows.withColumnsRenamed({name: prefix + name for name in columns})


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Spark inlines a plain expression into every downstream filter on it. Wrapping it in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


def replace_infinity(rows: DataFrame, replacement: float = 0.0) -> DataFrame:
    """Replace positive infinity in every floating-point column. Negative infinity and NaN are unchanged."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.replace(float("inf"), replacement, subset=float_columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation reduces large groups before the shuffle."""
    return _keep_one(rows, keys, min_by(struct(*rows.columns), struct(*order_by)))


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group."""
    return _keep_one(rows, keys, max_by(struct(*rows.columns), struct(*order_by)))


def _keep_one(rows: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(agg_expr.alias("_row"))
    return deduplicated.select(
        *(
            name if name in keys else col("_row")[name].alias(name)
            for name in rows.columns
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    join_conditions = [col(name).eqNullSafe(col(f"_right_{name}")) for name in keys]
    joined = left.join(with_prefix(right, "_right_", keys), join_conditions, how)
    return joined.drop(*(f"_right_{name}" for name in keys))


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global one-based row number ordered by ``order_by``. Ties are broken arbitrarily.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition statistics
    are collected to the driver, to compute each partition's offset.
    """
    id_columns = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_rows = materialize(rows.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_rows.groupBy("_part").agg(count("*"), F.max("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    cumulative_count = 0
    for partition_id, row_count, max_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_id
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
    return sorted_rows.select(*rows.columns, (col("_id") + offset).alias("position"))


def value_counts(rows: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Count rows per non-null value of ``column``, with ``position`` ranking the values by descending count."""
    counts = (
        rows.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias(name))
    )
    return with_position(counts, [desc(name), column])


def non_null_counts(rows: DataFrame, by: str) -> DataFrame:
    """For each non-null value of ``by``, count the non-null values in every other column."""
    counts = [count(name).alias(f"{name}_count") for name in rows.columns if name != by]
    return rows.filter(col(by).isNotNull()).groupBy(by).agg(*counts)
