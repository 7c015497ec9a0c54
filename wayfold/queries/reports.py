"""Demand and speed reports."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.analytics import demand, speed
from wayfold.operators.places import geocode_endpoints
from wayfold.operators.trips import trip_ends, trip_metrics
from wayfold.queries.inputs import (
    load_place_index,
    read_points_with_skew_check,
    track_points,
)


def _ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ends(track_points(spark, data_dir))


def _load_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_metrics(read_points_with_skew_check(spark, data_dir))


def demand_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends per country, state, city, suburb, neighbourhood and postcode."""
    return demand.demand_by_place(
        geocode_endpoints(
            track_points(spark, data_dir), load_place_index(spark, data_dir)
        )
    )


def demand_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start weekday and hour."""
    return demand.demand_by_time(_ends(spark, data_dir))


def local_demand_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by weekday and hour in the origin's local time zone."""
    return demand.local_demand_by_time(
        _ends(spark, data_dir), load_place_index(spark, data_dir)
    )


def top_origins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origin neighbourhoods by trip count for each city and hour."""
    return demand.top_origins_by_hour(
        _ends(spark, data_dir), load_place_index(spark, data_dir)
    )


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per city, with a seven-day moving average and the week-over-week change."""
    return demand.daily_demand_trend(
        _load_trip_metrics(spark, data_dir), load_place_index(spark, data_dir)
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per origin-destination suburb pair, with their typical distance and duration."""
    return demand.origin_destination_flows(
        _load_trip_metrics(spark, data_dir), load_place_index(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrent trips per day."""
    return demand.peak_concurrent_trips(_ends(spark, data_dir))


def suburb_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score suburbs by visit frequency in a random walk over the recorded trips."""
    return demand.suburb_flow_rank(
        _ends(spark, data_dir), load_place_index(spark, data_dir)
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for trip distance, duration and speed."""
    return speed.trip_summary(_load_trip_metrics(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median trip speed by start hour."""
    return speed.speed_by_hour(_load_trip_metrics(spark, data_dir))


def peak_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's four peak hours and measure the slowdown during them."""
    return speed.peak_hour_slowdown(
        _load_trip_metrics(spark, data_dir), load_place_index(spark, data_dir)
    )


def trip_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of trips by distance and duration."""
    return speed.trip_length_histogram(_load_trip_metrics(spark, data_dir))


def speed_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose speed is an outlier for their start hour."""
    return speed.speed_outlier_trips(_load_trip_metrics(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 85th and 95th percentiles of leg speed by hour."""
    return speed.speed_quantiles(read_points_with_skew_check(spark, data_dir))
