"""Queries that fit models to the track points. ``cutoff`` is the exclusive end date of the training period."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.models import (
    demand_forecast,
    destination,
    detours,
    duration,
    heights,
    streets,
    travel_mode,
    zones,
)
from wayfold.operators.places import locate_origins
from wayfold.operators.trips import trip_ends, trip_metrics
from wayfold.queries.inputs import (
    load_place_index,
    read_points_with_skew_check,
    track_points,
)
from wayfold.scratch import next_run_path
from wayfold.sources.tables import read_table


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-04-01",
    output: str | None = None,
) -> DataFrame:
    """Predict each holdout trip's duration in minutes from its distance, start and travel mode."""
    trips = trip_metrics(read_points_with_skew_check(spark, data_dir))
    labels = read_table(spark, data_dir, "trip_labels")
    return duration.predict_durations(
        trips, labels, cutoff, next_run_path(spark, output, "duration-model")
    )


def classify_travel_mode(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-04-01",
    output: str | None = None,
) -> DataFrame:
    """Classify the travel mode (walk, bike, bus or car) of each holdout or unlabelled trip."""
    points = read_points_with_skew_check(spark, data_dir)
    labels = read_table(spark, data_dir, "trip_labels")
    return travel_mode.classify_modes(
        points, labels, cutoff, next_run_path(spark, output, "mode-model")
    )


def forecast_hourly_demand(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-04-24"
) -> DataFrame:
    """Forecast hourly trip starts per city for one week, alongside the actual counts."""
    trips = trip_ends(track_points(spark, data_dir))
    return demand_forecast.forecast_hourly_demand(
        trips, load_place_index(spark, data_dir), cutoff
    )


def predict_destination(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-04-01"
) -> DataFrame:
    """Predict the three most likely destination cells for each holdout trip."""
    return destination.predict_destinations(
        trip_ends(track_points(spark, data_dir)), cutoff
    )


def cluster_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trip origins into at most five pick-up zones per city and assign each trip to its zone."""
    origins = locate_origins(
        trip_ends(track_points(spark, data_dir)),
        load_place_index(spark, data_dir),
        [],
        ["city"],
    )
    return zones.demand_zones(origins.dropna())


def unusual_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for detours, rare roads and anomalous speed against the typical route between its endpoints."""
    return detours.score_route_anomalies(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def infer_street_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer streets from the tracks, with trip count and speed per street and one row for unmatched traffic."""
    return streets.street_traffic(track_points(spark, data_dir))


def learn_ground_elevation(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-04-01"
) -> DataFrame:
    """Return each valid position with its ground elevation, estimated from trips before ``cutoff``."""
    return heights.with_ground_heights(track_points(spark, data_dir), cutoff)
