"""Exact medians of groups that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, raise_error, when

from wayfold.functions.numbers import is_finite
from wayfold.operators.frames import null_safe_join
from wayfold.operators.sizing import splittable

_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 3 / _ACCURACY, 0.5 + 3 / _ACCURACY]


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of ``value_column`` per group, omitting groups with no values.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in ``median`` loads each whole group into one task's memory. Here a mergeable quantile
    sketch first bounds the median. Values outside the bounds are then only counted, leaving just the
    few distinct values within them to sort. The values must be finite.
    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    non_null_df = df.select(
        *keys, col(value_column).cast("double").alias("_value")
    ).dropna(subset="_value")
    bounds_df = non_null_df.groupBy(*keys).agg(
        percentile_approx("_value", _MEDIAN_QUANTILE_BOUNDS, _ACCURACY).alias("_ends")
    )
    value, bounds = col("_value"), col("_ends")
    bucketed_value = (
        when(value < bounds[0], -math.inf)
        .when(value > bounds[1], math.inf)
        .otherwise(value)
    )
    counts = (
        null_safe_join(non_null_df, splittable(bounds_df), keys)
        .groupBy(*keys, bucketed_value.alias("_value"))
        .count()
    )

    group_window = Window.partitionBy(*keys)
    ranked = counts.withColumn(
        "_past_middle",
        2 * F.sum("count").over(group_window.orderBy("_value"))
        - F.sum("count").over(group_window),
    )
    lower_median = F.min(when(col("_past_middle") >= 0, value))
    upper_median = F.min(when(col("_past_middle") > 0, value))
    median = (lower_median + upper_median) / 2
    validated_median = when(is_finite(median), median).otherwise(
        raise_error(f"No finite median of {value_column} was bracketed")
    )
    return ranked.groupBy(*keys).agg(validated_median.alias(output_column))


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Compute ``aggregates`` per group and append the exact median of ``value_column`` as ``output_column``."""
    medians = exact_medians(df, keys, value_column, output_column)
    return null_safe_join(df.groupBy(*keys).agg(*aggregates), medians, keys, "left")
