"""Streaming jobs over the live feed.

Each job processes all available data, stops, and returns its output table. When rerun with the same
``output``, it resumes with the files added to the feed since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfold.queries.inputs import load_place_index
from wayfold.scratch import new_scratch_path
from wayfold.sources.tables import stream_table
from wayfold.streaming.active_trips import ActiveTrips
from wayfold.streaming.city_demand import CityDemand
from wayfold.streaming.clean_fixes import CleanFixes
from wayfold.streaming.device_sessions import DeviceSessions
from wayfold.streaming.latest_position import LatestPositions
from wayfold.streaming.trip_metrics import LiveTripMetrics


def _read_live_fix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "live_fixes")


def stream_clean_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop invalid fixes and deduplicate the rest."""
    job = CleanFixes(spark, output or new_scratch_path(spark, "clean-fixes"))
    return job.catch_up(_read_live_fix_stream(spark, data_dir))


def stream_trip_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the distance, duration and speed of each live trip."""
    job = LiveTripMetrics(spark, output or new_scratch_path(spark, "live-trips"))
    return job.catch_up(_read_live_fix_stream(spark, data_dir))


def stream_latest_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each device's latest position and its address."""
    job = LatestPositions(
        spark,
        output or new_scratch_path(spark, "positions"),
        load_place_index(spark, data_dir),
    )
    return job.catch_up(_read_live_fix_stream(spark, data_dir))


def stream_active_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count active trips per map area over a 15-minute sliding window."""
    job = ActiveTrips(spark, output or new_scratch_path(spark, "active-trips"))
    return job.catch_up(_read_live_fix_stream(spark, data_dir))


def stream_device_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each device's fixes, splitting at gaps of more than 30 minutes."""
    job = DeviceSessions(spark, output or new_scratch_path(spark, "sessions"))
    return job.catch_up(_read_live_fix_stream(spark, data_dir))


def stream_city_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count live trips by origin city and start hour."""
    job = CityDemand(
        spark,
        output or new_scratch_path(spark, "city-demand"),
        load_place_index(spark, data_dir),
    )
    return job.catch_up(_read_live_fix_stream(spark, data_dir))
