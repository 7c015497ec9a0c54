"""Queries for trip legs, endpoints and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold.functions import clock
from wayfold.operators import blocks, frames, summaries, trips
from wayfold.operators.blocks import POINT_KEY
from wayfold.operators.trips import MEASUREMENT_COLUMNS, TRIP_METRIC_COLUMNS
from wayfold.queries.inputs import (
    load_place_index,
    read_points_with_skew_check,
    track_points,
)

_PREVIOUS_COLUMNS = [f"previous_{name}" for name in MEASUREMENT_COLUMNS]


def trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one origin-destination row per trip in a single pass over the points, without publishing the result."""
    points_df = read_points_with_skew_check(spark, data_dir)
    return summaries.build_trip_table(
        summaries.summarise_trips(points_df, load_place_index(spark, data_dir))
    )


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each point with its address, weekday, hour and trip metrics, without publishing the result."""
    points_df = read_points_with_skew_check(spark, data_dir)
    return summaries.build_point_table(
        points_df,
        summaries.summarise_trips(points_df, load_place_index(spark, data_dir)),
    )


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, distance and speed of each trip."""
    metrics_df = trips.trip_metrics(read_points_with_skew_check(spark, data_dir))
    return metrics_df.select(
        "trip", "points", "start_time", "end_time", *TRIP_METRIC_COLUMNS
    )


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's ellipsoidal distance in km."""
    return trip_metrics(spark, data_dir).select("trip", "distance")


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's average speed in km/h from its distance and its duration in whole minutes."""
    return trip_metrics(spark, data_dir).select("trip", "average_speed")


def trip_distance_3d(
    spark: SparkSession, data_dir: str, elevation_unit: str = "m"
) -> DataFrame:
    """Compute each trip's 2D distance and its 3D distance including elevation changes."""
    return trips.compute_trip_distance_3d(
        read_points_with_skew_check(spark, data_dir), elevation_unit
    )


def elapsed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration in whole minutes."""
    minutes = clock.minutes_between(col("start_time"), col("end_time"))
    return trips.trip_ends(track_points(spark, data_dir)).select(
        "trip", minutes.alias("elapsed_time")
    )


def elapsed_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration in microseconds."""
    micros = clock.micros_between(col("start_time"), col("end_time"))
    return trips.trip_ends(track_points(spark, data_dir)).select(
        "trip", micros.alias("elapsed_micros")
    )


def previous_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous point's measurements to each point as lag columns."""
    return blocks.drop_block_key(
        blocks.with_previous(track_points(spark, data_dir), MEASUREMENT_COLUMNS)
    )


def leg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's predecessor and the distance, duration and speed of the leg between them."""
    legs_df = trips.with_leg_metrics(track_points(spark, data_dir))
    return legs_df.select(
        *POINT_KEY, *_PREVIOUS_COLUMNS, "leg_km", "leg_seconds", "leg_speed"
    )


def first_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last non-null value of each measurement per trip."""
    return trips.get_first_last_values(track_points(spark, data_dir))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's origin and destination as two rows."""
    return trips.get_trip_endpoints(track_points(spark, data_dir))


def first_row_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's first point, preserving null values."""
    return frames.keep_first(
        track_points(spark, data_dir), ["trip"], ["segment", "step"]
    )


def last_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's last point, preserving null values."""
    return frames.keep_last(
        track_points(spark, data_dir), ["trip"], ["segment", "step"]
    )
