"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "track_points": (
        "trip string, segment bigint, step bigint, time timestamp_ntz, "
        "latitude double, longitude double, elevation double"
    ),
    "gpx_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "file_changes": (
        "change_id bigint, file_path string, changed_at timestamp_ntz, change_kind string, file_text string"
    ),
    "live_fixes": (
        "fix_id bigint, device_id bigint, trip string, time_text string, "
        "latitude double, longitude double, elevation double, received_at timestamp_ntz"
    ),
    "geocoder_replies": "reply_id bigint, lat_lon string, fetched_at timestamp_ntz, reply_json string",
    "trip_labels": "trip string, activity string",
    "places": (
        "place_id bigint, latitude double, longitude double, country string, state string, city string, "
        "town string, suburb string, neighbourhood string, postcode string, time_zone string"
    ),
    "boundaries": (
        "area_id bigint, area_kind string, area_name string, "
        "ring array<struct<latitude: double, longitude: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Read an input table as a stream, oldest files first, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces turn the path into a glob pattern; a literal path would have to be a directory.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, f"{{{name}}}")
    )
