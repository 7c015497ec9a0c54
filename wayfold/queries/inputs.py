"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.blocks import deduplicate_if_skewed
from wayfold.operators.places import PlaceIndex, enrich_points
from wayfold.sources.tables import read_table


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``track_points`` table."""
    return read_table(spark, data_dir, "track_points")


def read_points_with_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read track points for per-trip processing, deduplicating if duplicates would cause task skew."""
    return deduplicate_if_skewed(track_points(spark, data_dir))


def load_place_index(spark: SparkSession, data_dir: str) -> PlaceIndex:
    """Index the ``places`` table for lookups within 0.5 km."""
    return PlaceIndex(read_table(spark, data_dir, "places"))


def load_enriched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated track points, with addresses on each trip's endpoints."""
    return enrich_points(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )
