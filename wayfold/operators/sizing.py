"""Join strategy and partitioning helpers based on table size and key skew."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)

from wayfold import settings
from wayfold.operators.frames import null_safe_join
from wayfold.scratch import materialize
from wayfold.session import session_settings
from wayfold.sources import files

_STORED_POINT_BYTES = 20
_SHUFFLED_ROW_BYTES = 32
_MAX_SAMPLED_FILES = 64


def estimate_point_count(points: DataFrame) -> int:
    """Estimate the point count from input file sizes without running a Spark job. Used only for performance tuning."""
    paths = sorted(points.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        files.size(points.sparkSession, unquote(path)) for path in sampled_paths
    )
    return (
        sampled_bytes * len(paths) // max(len(sampled_paths), 1) // _STORED_POINT_BYTES
    )


def spread(df: DataFrame, keys: Sequence[str], point_count: int) -> DataFrame:
    """Repartition ``df`` by ``keys`` if ``point_count`` requires more partitions than the default parallelism."""
    spark = df.sparkSession
    num_partitions = math.ceil(point_count / settings.get_rows_per_task(spark))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df
    )


def scale_shuffle_partitions(points: DataFrame) -> AbstractContextManager:
    """Return a context manager that scales shuffle partitions with ``points`` to target a fixed partition size.

    Unlike an explicit repartition, this preserves partial aggregation and skew handling.
    """
    spark = points.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    rows_per_task = settings.get_rows_per_task(spark)
    overrides = {
        partitions_key: max(
            math.ceil(estimate_point_count(points) / rows_per_task),
            int(spark.conf.get(partitions_key)),
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_task
        * _SHUFFLED_ROW_BYTES,
    }
    return session_settings(spark, overrides)


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Measure ``df`` and return whether its size times ``copies`` is within the broadcast threshold."""
    size = df.agg(_estimate_total_bytes()).first()[0] or 0
    return size * copies <= settings.get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for a broadcast join if it is within the threshold; otherwise prepare it for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else splittable(df)


def splittable(groups: DataFrame) -> DataFrame:
    """Rebalance a DataFrame with one row per key before joining it to a potentially skewed table.

    AQE skew join optimization only applies when both sides come directly from a shuffle.
    Aggregate and window outputs don't, because they are already partitioned by the join key.
    """
    return groups.hint("rebalance")


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``batch`` on ``keys``. ``df`` is only shuffled if the key set is too large to broadcast."""
    return build_key_filter(batch, keys)(df)


def build_key_filter(
    batch: DataFrame, keys: Sequence[str], max_in_values: int = 5000
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose ``keys`` appear in ``batch``. The batch is computed and measured once.

    The first key also gets a pushdown predicate for Parquet page skipping: an ``IN`` list of its values,
    or a ``BETWEEN`` range if there are more than ``max_in_values``.
    """
    key_df = materialize(batch.select(*keys).distinct())
    first_key = col(keys[0])
    dtype = key_df.schema[0].dataType.simpleString()

    def to_sql_literal(value: Column) -> Column:
        sql = concat(
            lit("CAST(CAST(X'"),
            F.hex(value.cast("string")),
            lit(f"' AS STRING) AS {dtype})"),
        )
        return coalesce(sql, lit("NULL"))

    sizes = key_df.groupBy(first_key).agg(_estimate_total_bytes().alias("bytes"))
    key_rows = sizes.select(to_sql_literal(first_key), "bytes").take(max_in_values + 1)
    size = sum(row[1] for row in key_rows)
    condition = f"IN ({', '.join(row[0] for row in key_rows) or 'NULL'})"
    if len(key_rows) > max_in_values:
        size, *bounds = sizes.agg(
            F.sum("bytes"),
            to_sql_literal(F.min(first_key)),
            to_sql_literal(F.max(first_key)),
        ).first()
        condition = f"BETWEEN {' AND '.join(bounds)}"
    pushdown_filter = expr(f"`{keys[0]}` {condition}") | first_key.isNull()
    lookup = (
        broadcast(key_df)
        if size <= settings.get_broadcast_threshold(batch.sparkSession)
        else splittable(key_df)
    )
    return lambda df: null_safe_join(
        df.filter(pushdown_filter), lookup, keys, "left_semi"
    )


def _estimate_total_bytes() -> Column:
    return F.sum(octet_length(to_json(struct("*"))))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
