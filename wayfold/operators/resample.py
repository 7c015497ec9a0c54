"""Time-series resampling: per-minute and per-month aggregates, and interpolation."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    explode,
    last_day,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from wayfold.functions import clock
from wayfold.functions.geodesy import wrap_longitude
from wayfold.operators.frames import (
    drop_incomplete,
    filter_day,
    null_safe_join,
    union_by_name,
    with_position,
)
from wayfold.operators.sizing import filter_by_batch_keys
from wayfold.scratch import materialize

RESAMPLED_COLUMNS = ("trip", "step", "latitude", "longitude", "elevation")

_POSITION_COLUMNS = ("latitude", "longitude", "elevation")


def minute_maxima(
    points: DataFrame,
    columns: Sequence[str] = RESAMPLED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the column-wise maximum per minute, dropping minutes in which any column has only nulls.

    All trips are aggregated together unless ``by`` separates them.
    """
    minutes = points.filter(col("time").isNotNull()).withColumn(
        "time", clock.floor_time(col("time"), clock.MINUTE)
    )
    return drop_incomplete(_extremes(minutes, [*by, "time"], columns, F.max))


def month_minima(
    points: DataFrame,
    columns: Sequence[str] = RESAMPLED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the column-wise minimum per calendar month, filling gaps between months with rows of nulls."""
    dated = points.filter(col("time").isNotNull()).withColumn(
        "month_end", last_day(col("time").cast("date"))
    )
    minima = materialize(_extremes(dated, [*by, "month_end"], columns, F.min))
    first_month = trunc(F.min("month_end"), "month")
    last_month = trunc(F.max("month_end"), "month")
    months = (
        minima.groupBy(*by)
        .agg(
            sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")).alias(
                "months"
            )
        )
        .select(*by, explode(transform("months", last_day)).alias("month_end"))
    )
    return null_safe_join(months, minima, [*by, "month_end"], "left")


def _extremes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Apply ``agg_fn`` to each column per group. Pre-group by string columns, as aggregating them requires a sort."""
    aggs = {name: agg_fn(name).alias(name) for name in columns if name not in keys}
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in aggs
    ]
    non_string_aggs = [
        expr for name, expr in aggs.items() if name not in string_columns
    ]
    return (
        df.groupBy(*keys, *string_columns)
        .agg(count("*"), *non_string_aggs)
        .groupBy(*keys)
        .agg(*aggs.values())
    )


def trips_in_resample(points: DataFrame) -> DataFrame:
    """Return one row per trip, with ``in_resample`` indicating whether it appears in ``minute_maxima``."""
    all_trips = points.select("trip", lit(False).alias("in_resample"))
    resampled_trips = minute_maxima(points, ["trip", "elevation"]).select(
        "trip", lit(True).alias("in_resample")
    )
    return (
        union_by_name(all_trips, resampled_trips)
        .groupBy("trip")
        .agg(bool_or("in_resample").alias("in_resample"))
    )


def raw_and_resampled(points: DataFrame) -> DataFrame:
    """Union raw points with ``minute_maxima``, keeping the last row per source, trip and position.

    Time is not part of the deduplication key, so a trip's fixes with the same coordinates and elevation
    become one row. Raw timestamps are truncated to whole seconds.
    """
    return _deduplicate_and_union(points, minute_maxima(points))


def _deduplicate_and_union(points: DataFrame, maxima: DataFrame) -> DataFrame:
    last_time = clock.floor_time(max_by("time", struct("segment", "step")), 1)
    raw = points.groupBy(lit(False).alias("resampled"), "trip", *_POSITION_COLUMNS).agg(
        last_time.alias("time")
    )
    resampled = maxima.groupBy(lit(True).alias("resampled"), "trip", *_POSITION_COLUMNS)
    return union_by_name(raw, resampled.agg(F.max("time").alias("time")))


def day_timeline(points: DataFrame, day: date | str) -> DataFrame:
    """Return the ``raw_and_resampled`` rows for one day, numbered by ``position`` in time order.

    Only trips with a point on that day can contribute raw rows, so the rest are filtered out before deduplication.
    """
    sort_keys = ["time", "resampled", "trip", *_POSITION_COLUMNS]
    active_trip_points = filter_by_batch_keys(points, filter_day(points, day), ["trip"])
    timeline = filter_day(
        _deduplicate_and_union(active_trip_points, minute_maxima(points)), day
    )
    return with_position(timeline, [asc_nulls_last(name) for name in sort_keys]).select(
        "position", *sort_keys
    )


def interpolate_tracks(
    points: DataFrame, every_seconds: int = 30, max_gap_seconds: int = 300
) -> DataFrame:
    """Linearly interpolate each segment's position at every multiple of ``every_seconds``.

    Gaps between segments or longer than ``max_gap_seconds`` are not filled. For duplicate timestamps,
    the last point is used. Segments are partitioned into time slices. Points near the start of a slice
    are replicated to the previous slice so that its final gap can be interpolated.
    """
    slice_seconds = max(clock.HOUR, 12 * max_gap_seconds)
    time = col("time")
    primary_slice = clock.time_slot(time, slice_seconds)
    earliest_slice = clock.time_slot(
        clock.add_seconds(time, -max_gap_seconds), slice_seconds
    )
    sliced = (
        points.filter(time.isNotNull())
        .groupBy("trip", "segment", "time")
        .agg(*(max_by(name, "step").alias(name) for name in _POSITION_COLUMNS))
        .withColumn("slice", explode(sequence(earliest_slice, primary_slice)))
    )
    slice_window = Window.partitionBy("trip", "segment", "slice").orderBy("time")
    lead_columns = {
        f"next_{name}": lead(name).over(slice_window)
        for name in ("time", *_POSITION_COLUMNS)
    }
    gaps = (
        sliced.withColumns(lead_columns)
        .filter(col("slice") == primary_slice)
        .withColumn("gap", clock.seconds_between(time, col("next_time")))
    )

    # Each point generates the samples in the half-open interval [time, next_time).
    end_time = when(col("gap") <= max_gap_seconds, col("next_time")).otherwise(time)
    slots = sequence(
        clock.time_slot(time, every_seconds), clock.time_slot(end_time, every_seconds)
    )
    sample_time = col("mark")
    samples = (
        gaps.withColumn("slot", explode(slots))
        .withColumn("mark", clock.slot_start(col("slot"), every_seconds))
        .filter(
            (sample_time == time) | ((sample_time > time) & (sample_time < end_time))
        )
    )
    fraction = clock.seconds_between(time, sample_time) / col("gap")

    def interpolate(name: str, wrap=lambda value: value) -> Column:
        interpolated = wrap(
            col(name) + wrap(col(f"next_{name}") - col(name)) * fraction
        )
        return when(sample_time == time, col(name)).otherwise(interpolated).alias(name)

    return samples.select(
        "trip",
        "segment",
        sample_time.alias("time"),
        interpolate("latitude"),
        interpolate("longitude", wrap_longitude),
        interpolate("elevation"),
        (sample_time != time).alias("interpolated"),
    )
