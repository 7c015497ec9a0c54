"""Read and write track segments as newline-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    format_string,
    from_json,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from wayfold.operators.blocks import concatenate_text, deduplicate_by_block
from wayfold.operators.reducers import Measure, count_where, first_known

# Point and LineString coordinates have different nesting depths, so they are first read as strings.
FEATURE_SCHEMA = (
    "type string, properties struct<trip: string, segment: bigint, start_time: string>, "
    "geometry struct<type: string, coordinates: string>"
)


def build_segment_features(points_df: DataFrame) -> DataFrame:
    """Serialize each trip segment as a GeoJSON feature: a ``LineString``, or a ``Point`` if it has only one point.

    A feature is a single line of text, so each segment's coordinates must fit in one string.
    """
    position = concat(lit("["), "longitude", lit(","), "latitude", lit("]"))
    measures = {"points": count_where(), "time": Measure(first_known, col("time"))}
    segments_df = concatenate_text(
        deduplicate_by_block(points_df), position, ",", "segment", measures
    )
    start_time = replace(col("time").cast("string"), lit(" "), lit("T")).alias(
        "start_time"
    )
    properties = to_json(
        struct("trip", "segment", start_time), {"ignoreNullFields": "false"}
    )
    geometry = when(
        col("points") == 1, format_string('{"type":"Point","coordinates":%s}', "text")
    ).otherwise(format_string('{"type":"LineString","coordinates":[%s]}', "text"))
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, geometry
    )
    return segments_df.select(feature.alias("feature"))


def write_trip_lines(points_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the features from ``build_segment_features``."""
    build_segment_features(points_df).write.mode("overwrite").text(path)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_trip_lines`` as one row per feature, with ``[longitude, latitude]`` pairs."""
    coords_json = col("geometry.coordinates")
    line_coords_json = when(
        col("geometry.type") == "Point", concat(lit("["), coords_json, lit("]"))
    ).otherwise(coords_json)
    features_df = spark.read.schema(FEATURE_SCHEMA).json(path, mode="FAILFAST")
    return features_df.withColumn(
        "coordinates", from_json(line_coords_json, "array<array<double>>")
    ).select(
        "properties.trip",
        "properties.segment",
        col("geometry.type").alias("geometry_type"),
        array_size("coordinates").cast("long").alias("points"),
        col("properties.start_time").cast("timestamp_ntz").alias("start_time"),
        "coordinates",
    )
