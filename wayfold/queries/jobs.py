"""Batch jobs over the input tables. Each job persists its outputs and reads one of them back as its result."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.analytics.sampling import save_sample
from wayfold.plans import cleaning, trip_job, validation
from wayfold.plans.batches import split_into_batches
from wayfold.plans.geocode_cache import GeocodeCache
from wayfold.plans.workspace import Workspace
from wayfold.queries.inputs import (
    load_place_index,
    read_points_with_skew_check,
    track_points,
)
from wayfold.queries.trips import trip_metrics
from wayfold.scratch import new_scratch_path, next_run_path
from wayfold.sources import geojson
from wayfold.sources.layers import POINTS_SCHEMA, Layer
from wayfold.sources.sql_tables import open_tables
from wayfold.sources.tables import read_table, table_path


def _build_enriched_workspace(
    spark: SparkSession, data_dir: str, output: str | None
) -> Workspace:
    """Create a workspace and build its enriched layer from ``track_points``, which is already a merged layer."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "workspace"))
    trip_job.enrich(
        workspace, load_place_index(spark, data_dir), track_points(spark, data_dir)
    )
    return workspace


def _build_geocode_cache(
    spark: SparkSession, data_dir: str, folder: str
) -> GeocodeCache:
    cache = GeocodeCache(spark, folder)
    for batch in split_into_batches(
        read_table(spark, data_dir, "geocoder_replies"), "reply_id", batches=3
    ):
        cache.merge(batch)
    return cache


def enrich_track_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the enriched layer: all points, with addresses on each trip's endpoints."""
    return _build_enriched_workspace(spark, data_dir, output).enriched.read()


def build_point_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the enriched layer, then publish the point table ``feature_data``."""
    return trip_job.publish_points(_build_enriched_workspace(spark, data_dir, output))


def build_trip_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the point table, then publish the trip table ``compact_data``."""
    workspace = _build_enriched_workspace(spark, data_dir, output)
    trip_job.publish_points(workspace)
    return trip_job.publish_trips(workspace)


def refresh_report_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trip table, then publish ``report_cube`` with demand and speed for every filter combination."""
    workspace = _build_enriched_workspace(spark, data_dir, output)
    trip_job.publish_points(workspace)
    trip_job.publish_trips(workspace)
    return trip_job.publish_report(workspace)


def validate_track_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a validation status to every raw file, and quarantine those that cannot produce a trip."""
    quarantine_path = next_run_path(spark, output, "quarantine")
    return validation.validate_files(
        read_table(spark, data_dir, "gpx_files"), quarantine_path
    )


def merge_geocode_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved geocoder replies into the persistent geocode cache in batches."""
    return _build_geocode_cache(
        spark, data_dir, output or new_scratch_path(spark, "geocode-cache")
    ).addresses.read()


def trips_from_geocode_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the point and trip tables using the geocode cache as the only address source."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "workspace"))
    cache = _build_geocode_cache(spark, data_dir, f"{workspace.folder}/geocode_cache")
    trip_job.enrich(workspace, cache, track_points(spark, data_dir))
    trip_job.publish_points(workspace)
    return trip_job.publish_trips(workspace)


def remove_position_spikes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the tracks with GPS spikes removed, and report the distance the spikes had added."""
    return cleaning.remove_position_spikes(
        track_points(spark, data_dir), next_run_path(spark, output, "cleaning")
    )


def export_trip_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every track segment as a GeoJSON feature, and read the features back."""
    folder = output or new_scratch_path(spark, "trip-lines")
    geojson.write_trip_lines(read_points_with_skew_check(spark, data_dir), folder)
    return geojson.read_trip_lines(spark, folder)


def sample_trips_by_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the points of a deterministic 10% sample of trips, stratified by start hour."""
    return save_sample(
        read_points_with_skew_check(spark, data_dir),
        next_run_path(spark, output, "sample"),
    )


def write_parquet_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the merged layer of the workspace at ``output`` with ``track_points``, as GZIP Parquet."""
    layer = Workspace(spark, output or new_scratch_path(spark, "workspace")).merged
    layer.replace(track_points(spark, data_dir))
    return layer.read()


def read_parquet_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``track_points`` as a Parquet layer with an explicit schema."""
    return Layer(spark, table_path(data_dir, "track_points"), POINTS_SCHEMA).read()


def write_sql_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each trip's duration, distance and speed as the SQL table ``trip_metrics``."""
    tables = open_tables(spark, output or new_scratch_path(spark, "tables"))
    tables.replace("trip_metrics", trip_metrics(spark, data_dir))
    return tables.read("trip_metrics")
