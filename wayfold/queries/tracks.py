"""Data quality and movement analysis queries for tracks."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.analytics import movement, quality
from wayfold.operators import simplify, smoothing
from wayfold.queries.inputs import (
    load_place_index,
    read_points_with_skew_check,
    track_points,
)


def audit_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording's duplicates, missing values, timestamp anomalies, longest gap and empty fixes."""
    return quality.audit_points(track_points(spark, data_dir))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recordings saved under different names and select a canonical name."""
    return quality.duplicate_recordings(read_points_with_skew_check(spark, data_dir))


def split_trips_at_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split recordings into rides at pauses of more than ten minutes."""
    return movement.split_at_pauses(track_points(spark, data_dir))


def moving_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's moving, stationary and paused time, and its speed while moving."""
    return movement.moving_speed(read_points_with_skew_check(spark, data_dir))


def detect_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time of each stop lasting at least two minutes."""
    return movement.detect_stops(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def elevation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's total ascent, total descent and elevation range."""
    return movement.elevation_gain(read_points_with_skew_check(spark, data_dir))


def city_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that each trip passes through, in order."""
    return movement.city_visits(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth tracks with a Kalman filter to reduce GPS jitter."""
    return smoothing.smooth_tracks(read_points_with_skew_check(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track, preserving its shape within a ten-metre tolerance."""
    return simplify.simplify_tracks(read_points_with_skew_check(spark, data_dir))
