"""Data quality checks for duplicate rows, timestamp anomalies, GPS spikes and duplicate recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, greatest, least, lit, substr, when

from wayfold.functions.fingerprints import fingerprint
from wayfold.functions.geodesy import geodesic_km
from wayfold.operators.blocks import (
    aggregate_trips,
    with_neighbours,
    with_sequence,
    deduplicate_if_skewed,
)
from wayfold.operators.frames import with_costly_column
from wayfold.operators.reducers import count_where
from wayfold.operators.sizing import splittable
from wayfold.operators.trips import MEASUREMENT_COLUMNS, leg_km, leg_seconds
from wayfold.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]
_MAX_KM_PER_DEGREE = 111.7


def is_zero_position() -> Column:
    """Check whether a point is at (0, 0), which GPS receivers report when they have no fix."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def audit_points(points: DataFrame) -> DataFrame:
    """Count duplicate rows, null values, zero positions and timestamp anomalies for each trip."""
    counts = {
        "points": count_where(),
        "null_times": count_where(col("time").isNull()),
        "null_elevations": count_where(col("elevation").isNull()),
        "zero_positions": count_where(is_zero_position()),
    }
    leg_counts = {
        "segment_changes": (
            col("segment_number") != col("previous_segment_number")
        ).cast("long"),
        "equal_times": (col("time") == col("previous_time")).cast("long"),
        "backward_times": (col("time") < col("previous_time")).cast("long"),
    }
    audit = aggregate_trips(
        deduplicate_if_skewed(points).withColumn("segment_number", col("segment")),
        counts,
        linked=["time", "segment_number"],
        leg_totals=leg_counts,
        leg_maxima={"longest_gap_seconds": leg_seconds()},
        skip_nulls=True,
    )
    return audit.join(points.groupBy("trip").count(), "trip").select(
        "trip",
        "points",
        (col("count") - col("points")).alias("repeated_rows"),
        (col("segment_changes") + 1).alias("segments"),
        "null_times",
        "null_elevations",
        "zero_positions",
        "equal_times",
        "backward_times",
        "longest_gap_seconds",
    )


def flag_invalid_positions(
    points: DataFrame, min_jump_km: float = 1.0, min_ratio: float = 2.0
) -> DataFrame:
    """Deduplicate points and add a rejection ``reason``: ``'zero_position'``, ``'spike'`` or null if valid.

    A point is a spike if its distance to each neighbour exceeds both ``min_jump_km`` and ``min_ratio``
    times the distance between the two neighbours. Zero positions are excluded from spike detection.
    """
    inbound_km = leg_km()
    outbound_km = geodesic_km(
        "latitude", "longitude", "next_latitude", "next_longitude"
    )
    direct_km = geodesic_km(
        "previous_latitude", "previous_longitude", "next_latitude", "next_longitude"
    )
    threshold_km = greatest(min_ratio * direct_km, lit(min_jump_km))
    # This cheap upper bound avoids the geodesic calculation for nearly all points.
    delta_degrees = sum(
        F.abs(col(name) - col(f"previous_{name}")) for name in _POSITION_COLUMNS
    )
    is_candidate = (delta_degrees * _MAX_KM_PER_DEGREE > min_jump_km) & col(
        "next_latitude"
    ).isNotNull()
    reason = when(is_zero_position(), "zero_position").when(
        is_candidate & (least(inbound_km, outbound_km) > threshold_km), "spike"
    )
    # Prefix the trip key to partition zero positions separately, so they are never neighbours of other points.
    rekeyed_points = points.withColumn(
        "trip", concat(is_zero_position().cast("int"), "trip")
    )
    points_with_neighbours = with_neighbours(
        rekeyed_points, _POSITION_COLUMNS
    ).withColumn("trip", substr("trip", lit(2)))
    return with_costly_column(points_with_neighbours, "reason", reason).select(
        *points.columns, "reason"
    )


def drop_invalid_positions(points: DataFrame) -> DataFrame:
    """Deduplicate points and drop those flagged by ``flag_invalid_positions``."""
    return flag_invalid_positions(points).filter(col("reason").isNull()).drop("reason")


def cleaning_report(points: DataFrame, valid_points: DataFrame) -> DataFrame:
    """Report each trip's removed and retained point counts, and its distance before and after cleaning."""
    counts = {"points": count_where(), "zero_points": count_where(is_zero_position())}
    raw_stats = aggregate_trips(points, counts, _POSITION_COLUMNS, {"raw_km": leg_km()})
    clean_stats = aggregate_trips(
        valid_points,
        {"kept_points": count_where()},
        _POSITION_COLUMNS,
        {"clean_km": leg_km()},
    )
    spike_count = col("points") - col("zero_points") - col("kept_points")
    return (
        raw_stats.join(clean_stats, "trip", "left")
        .fillna(0, ["kept_points", "clean_km"])
        .select(
            "trip",
            "zero_points",
            spike_count.alias("spike_points"),
            "kept_points",
            "raw_km",
            "clean_km",
        )
    )


def group_duplicate_trips(fingerprints: DataFrame) -> DataFrame:
    """Add the minimum trip name (``kept_trip``) and the trip count (``copies``) for each ``fingerprint``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("trip").alias("kept_trip"), count("*").alias("copies")
    )
    return fingerprints.join(splittable(groups), "fingerprint")


def duplicate_recordings(points: DataFrame) -> DataFrame:
    """Group trips with identical point sequences, ignoring trip names and segment numbers."""
    trips = (
        with_sequence(points)
        .groupBy("trip")
        .agg(fingerprint("seq", *MEASUREMENT_COLUMNS).alias("fingerprint"))
    )
    return group_duplicate_trips(materialize(trips)).select(
        "trip", "kept_trip", "copies"
    )
