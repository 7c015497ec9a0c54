"""Operators for live fixes: individual position events from phones, possibly out of order or duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from wayfold.functions import clock
from wayfold.functions.geodesy import is_position
from wayfold.operators.frames import union_by_name, with_costly_column, with_position
from wayfold.operators.sizing import splittable
from wayfold.operators.trips import MEASUREMENT_COLUMNS


def with_fix_time(fixes: DataFrame) -> DataFrame:
    """Add ``time``, the device timestamp parsed from ``time_text``."""
    return with_costly_column(fixes, "time", clock.parse_timestamp(col("time_text")))


def validate_fixes(fixes: DataFrame, max_delay_seconds: int = clock.DAY) -> DataFrame:
    """Add ``time`` and a rejection ``reason``, which is null for valid fixes.

    The reasons are ``'time'`` (unparseable), ``'lateness'`` (too far from ``received_at``, in either
    direction) and ``'position'`` (missing or out of range).
    """
    delay = F.abs(clock.seconds_between(col("time"), col("received_at")))
    reason = (
        when(col("time").isNull(), "time")
        .when(delay > max_delay_seconds, "lateness")
        .when(~is_position(col("latitude"), col("longitude")), "position")
    )
    return with_fix_time(fixes).withColumn("reason", reason)


def sessionize_fixes(fixes: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionize fixes with a valid time and position into track points with ``segment``, ``step`` and ``seq``.

    A trip's fixes are ordered by time, then ``fix_id``, and a gap longer than ``gap_seconds`` starts a new
    segment. One range-partitioned sort numbers all fixes, regardless of skew in trips or times. Such a gap
    cannot fit inside a time slot of ``gap_seconds``, so segments are derived from one summary row per slot.
    """
    valid_fixes = with_fix_time(
        fixes.select("fix_id", "trip", "time_text", *MEASUREMENT_COLUMNS[1:]).distinct()
    )
    valid_fixes = valid_fixes.filter(
        col("time").isNotNull() & is_position(col("latitude"), col("longitude"))
    )
    sorted_fixes = with_position(
        valid_fixes.drop("time_text"), ["trip", "time", "fix_id"]
    )
    sorted_fixes = sorted_fixes.withColumn(
        "slot", clock.time_slot(col("time"), gap_seconds)
    )

    trip_window = Window.partitionBy("trip").orderBy("slot")
    gap = clock.seconds_between(lag("closes_at").over(trip_window), col("opens_at"))
    slots = (
        sorted_fixes.groupBy("trip", "slot")
        .agg(
            F.min("time").alias("opens_at"),
            F.max("time").alias("closes_at"),
            F.min("position").alias("first"),
        )
        .withColumn(
            "segment_start", when(gap.isNull() | (gap > gap_seconds), col("first"))
        )
        .select(
            "trip",
            "slot",
            (count("segment_start").over(trip_window) - 1).alias("segment"),
            F.max("segment_start").over(trip_window).alias("segment_start"),
            F.min("first").over(trip_window).alias("trip_start"),
        )
    )
    return sorted_fixes.join(splittable(slots), ["trip", "slot"]).select(
        "fix_id",
        "trip",
        "segment",
        (col("position") - col("segment_start")).alias("step"),
        (col("position") - col("trip_start")).alias("seq"),
        *MEASUREMENT_COLUMNS,
    )


def union_points_and_fixes(points: DataFrame, fixes: DataFrame) -> DataFrame:
    """Union archived points and live fixes, tagging each row with its ``source``."""
    archive = points.select(lit("archive").alias("source"), "*")
    live = with_fix_time(fixes).select(
        lit("live").alias("source"), "trip", *MEASUREMENT_COLUMNS, "fix_id", "device_id"
    )
    return union_by_name(archive, live)
