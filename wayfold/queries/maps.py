"""Spatial traffic and route similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.analytics import maps, rides, routes, sketches, speed
from wayfold.queries.inputs import read_points_with_skew_check, track_points
from wayfold.scratch import next_run_path
from wayfold.sources.layers import save_layer
from wayfold.sources.tables import read_table


def point_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of point and trip counts at three zoom levels."""
    return maps.density_grid(read_points_with_skew_check(spark, data_dir))


def congestion_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion by grid cell and hour, relative to each cell's typical speed."""
    return speed.congestion_by_cell(track_points(spark, data_dir))


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips that start in, end in or pass through each boundary polygon."""
    return maps.area_traffic(
        read_points_with_skew_check(spark, data_dir),
        read_table(spark, data_dir, "boundaries"),
    )


def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells with a high density of trip endpoints into hotspots of arbitrary shape."""
    return maps.demand_hotspots(track_points(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest origin to each cell."""
    return maps.shortest_travel_times(track_points(spark, data_dir))


def approx_trips_per_cell(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct trips per cell, by month and overall, from persisted daily sketches."""
    daily_sketches = sketches.daily_trip_sketches(track_points(spark, data_dir))
    return sketches.trips_per_cell(
        save_layer(daily_sketches, next_run_path(spark, output, "daily-sketches"))
    )


def approx_frequent_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent cell-to-cell transitions."""
    return sketches.frequent_moves(track_points(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that multiple trips follow from start to end."""
    return routes.popular_routes(track_points(spark, data_dir))


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another trip with a nearly identical route."""
    return routes.similar_routes(track_points(spark, data_dir))


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of recordings made on the same ride."""
    return rides.shared_rides(read_points_with_skew_check(spark, data_dir))
