"""Exploratory queries on archived track points: filtering, counting, sorting and resampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from wayfold.operators import blocks, frames, resample
from wayfold.operators.blocks import POINT_KEY
from wayfold.operators.trips import with_weekday_hour
from wayfold.queries.inputs import track_points
from wayfold.sources.tables import read_table


def filter_trip(
    spark: SparkSession,
    data_dir: str,
    trip: str = "data/01_raw/ring-shuttle-logger.gpx",
) -> DataFrame:
    """Return all rows for the given trip."""
    return frames.filter_trip(track_points(spark, data_dir), trip)


def filter_day(
    spark: SparkSession, data_dir: str, day: str = "2023-03-03"
) -> DataFrame:
    """Return all rows recorded on the given calendar day."""
    return frames.filter_day(track_points(spark, data_dir), day)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return frames.drop_incomplete(track_points(spark, data_dir))


def project_columns(
    spark: SparkSession, data_dir: str, source: str = "archive"
) -> DataFrame:
    """Select source-prefixed time and position columns and a ``source`` label, for comparison with other datasets."""
    columns = ["time", "latitude", "longitude"]
    labeled_df = track_points(spark, data_dir).select(
        *POINT_KEY, *columns, lit(source).alias("source")
    )
    return frames.with_prefix(labeled_df, f"{source}_", columns)


def replace_infinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace infinite measurements in the live fixes with 0, since reporting tools don't support infinity."""
    return frames.replace_infinity(read_table(spark, data_dir, "live_fixes"))


def weekday_hour(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return the weekday and hour of each point."""
    times_df = track_points(spark, data_dir).select(*POINT_KEY, "time").distinct()
    return with_weekday_hour(times_df, time_zone).drop("time")


def points_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per trip, ranked in descending order."""
    return frames.value_counts(track_points(spark, data_dir), "trip", "row_count")


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points and assign a global row number ordered by time."""
    points_df = track_points(spark, data_dir)
    numbered_df = frames.with_position(
        blocks.deduplicate_points(points_df), [asc_nulls_last("time"), *POINT_KEY]
    )
    return numbered_df.select("position", *points_df.columns)


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct trips and flag whether each still appears after one-minute resampling."""
    return resample.trips_in_resample(track_points(spark, data_dir))


def resample_minute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's maximum per minute across all trips."""
    return resample.minute_maxima(track_points(spark, data_dir))


def resample_month_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's minimum per calendar month, including empty months."""
    return resample.month_minima(track_points(spark, data_dir))


def union_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw and per-minute rows, then deduplicate by trip and position, keeping the last row."""
    return resample.raw_and_resampled(track_points(spark, data_dir))


def day_timeline(
    spark: SparkSession, data_dir: str, day: str = "2023-03-03"
) -> DataFrame:
    """Combine one day's raw and per-minute rows into a single numbered timeline."""
    return resample.day_timeline(track_points(spark, data_dir), day)


def interpolate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each segment's position at every full and half minute."""
    return resample.interpolate_tracks(track_points(spark, data_dir))
