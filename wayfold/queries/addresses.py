"""Reverse geocoding queries backed by the places table or saved geocoder replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold.functions import addresses
from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.operators import blocks, frames, places, replies
from wayfold.operators.trips import get_trip_endpoints
from wayfold.queries.inputs import load_enriched_points, load_place_index, track_points
from wayfold.sources.tables import read_table


def _read_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_replies")


def _get_enriched_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints, the only enriched rows that can have an address, without shuffling other points."""
    return places.addressed_end_points(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def geocode_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's origin and destination with the nearest address."""
    return places.geocode_endpoints(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points and add the nearest address to each."""
    return load_place_index(spark, data_dir).locate(
        blocks.deduplicate_points(track_points(spark, data_dir))
    )


def attach_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points and add addresses to each trip's endpoints, without persisting the result."""
    return load_enriched_points(spark, data_dir)


def forward_fill_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched points with time, elevation and address forward-filled within each trip."""
    return places.forward_fill_enriched_points(
        track_points(spark, data_dir), load_place_index(spark, data_dir)
    )


def points_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded points per city, ranked by descending count."""
    return frames.value_counts(
        _get_enriched_endpoints(spark, data_dir), "city", "points"
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the enriched points, per city."""
    return frames.non_null_counts(_get_enriched_endpoints(spark, data_dir), "city")


def city_or_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and city of each successful reply, falling back to the town if there is no city."""
    parsed = replies.parse_replies(_read_geocoder_replies(spark, data_dir))
    return parsed.filter(col("status") == replies.STATUS_OK).select(
        "reply_id", "lat_lon", "city"
    )


def coordinate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's origin and destination with the geocoder lookup key ``lat_lon``."""
    endpoints = get_trip_endpoints(
        track_points(spark, data_dir), ["latitude", "longitude"]
    )
    return endpoints.withColumn(
        "lat_lon", addresses.format_lookup_text(col("latitude"), col("longitude"))
    )


def parse_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved reply into a status and the six address fields."""
    return replies.parse_replies(_read_geocoder_replies(spark, data_dir)).select(
        "reply_id", "status", *ADDRESS_FIELDS
    )


def geocode_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each trip's origin and destination using the latest successful reply for each position."""
    return replies.geocode_from_replies(
        track_points(spark, data_dir), _read_geocoder_replies(spark, data_dir)
    )


def pending_geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint positions that still need to be geocoded."""
    return replies.pending_requests(
        track_points(spark, data_dir), _read_geocoder_replies(spark, data_dir)
    )
