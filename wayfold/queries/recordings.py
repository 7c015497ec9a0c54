"""Queries that parse raw input into track points: GPX documents, timestamp strings and live fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from wayfold.functions import clock
from wayfold.operators import fixes
from wayfold.operators.sizing import ensure_min_parallelism
from wayfold.queries.inputs import track_points
from wayfold.sources import gpx
from wayfold.sources.tables import read_table


def _read_time_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "live_fixes")
        .select("fix_id", "time_text")
        .distinct()
    )


def parse_gpx_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents in the ``gpx_files`` table into track points."""
    documents_df = ensure_min_parallelism(read_table(spark, data_dir, "gpx_files"))
    return gpx.explode_track_points(gpx.parse_documents(documents_df), with_seq=True)


def number_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize live fixes into numbered track points, starting a new segment after each five-minute gap."""
    return fixes.sessionize_fixes(read_table(spark, data_dir, "live_fixes"))


def union_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived points with live fixes."""
    return fixes.union_points_and_fixes(
        track_points(spark, data_dir), read_table(spark, data_dir, "live_fixes")
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fix's timestamp string into its wall-clock time and a separate UTC offset."""
    time_text = col("time_text")
    parsed_columns = clock.parse_timestamp(time_text).alias(
        "time"
    ), clock.parse_offset_minutes(time_text).alias("offset_minutes")
    return _read_time_strings(spark, data_dir).select("fix_id", *parsed_columns)


def truncate_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each fix's timestamp string to whole seconds and parse the result."""
    truncated_df = _read_time_strings(spark, data_dir).select(
        "fix_id", clock.truncate_to_seconds(col("time_text")).alias("cut_text")
    )
    return truncated_df.withColumn("time", clock.parse_timestamp(col("cut_text")))


def parse_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which strict format, if any, each fix's timestamp string matches and parse it with that format."""
    parsed_columns = {
        name: clock.parse_strict_timestamp(col("time_text"), pattern)
        for name, pattern in clock.STRICT_FORMATS.items()
    }
    matched_format = coalesce(
        *(when(col(name).isNotNull(), name) for name in parsed_columns)
    )
    parsed_df = _read_time_strings(spark, data_dir).withColumns(parsed_columns)
    return parsed_df.select(
        "fix_id",
        matched_format.alias("time_format"),
        coalesce(*parsed_columns).alias("time"),
    )
