"""Build the point and trip tables directly from track points.

The main job persists a layer after each stage. When those layers aren't needed, both tables can be derived
from per-trip summaries computed in one pass over the points. The output matches the staged pipeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from wayfold.functions import clock
from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.operators.blocks import POINT_KEY, deduplicate_by_block, join_trip_values
from wayfold.operators.places import AddressSource, locate_ends
from wayfold.operators.trips import (
    ENDPOINT_COLUMNS,
    FEATURES,
    MEASUREMENT_COLUMNS,
    ENDPOINT_ROLES,
    TRIP_METRIC_COLUMNS,
    trip_metrics,
    with_weekday_hour,
)


def summarise_trips(points: DataFrame, address_source: AddressSource) -> DataFrame:
    """Return the output of ``trip_metrics`` enriched with origin and destination addresses."""
    endpoint_cols = [
        f"{role}_{name}"
        for role in ENDPOINT_ROLES
        for name in ("segment", "step", "time", "elevation")
    ]
    return locate_ends(
        trip_metrics(points),
        address_source,
        [*TRIP_METRIC_COLUMNS, *endpoint_cols],
        ADDRESS_FIELDS,
    )


def build_trip_table(summaries: DataFrame) -> DataFrame:
    """Build the trip table. Only endpoints are geocoded, so null origin address fields fall back to the destination."""
    derived = {
        f"origin_{name}": coalesce(f"origin_{name}", f"destination_{name}")
        for name in ADDRESS_FIELDS
    }
    for role in ENDPOINT_ROLES:
        time = col(f"{role}_time")
        derived |= {
            f"{role}_weekday": clock.weekday_name(time),
            f"{role}_hour": clock.hour_of_day(time),
        }
    endpoint_cols = [
        f"{role}_{name}" for role in ENDPOINT_ROLES for name in ENDPOINT_COLUMNS
    ]
    return summaries.withColumns(derived).select(
        "trip", col("origin_step").alias("step"), *TRIP_METRIC_COLUMNS, *endpoint_cols
    )


def build_point_table(points: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build the point table by joining points to their trip summaries and deduplicating."""
    is_origin, is_destination = (
        (col("segment") == col(f"{role}_segment"))
        & (col("step") == col(f"{role}_step"))
        for role in ENDPOINT_ROLES
    )
    addresses = [
        when(is_origin, col(f"origin_{name}"))
        .when(is_destination, col(f"destination_{name}"))
        .alias(name)
        for name in ADDRESS_FIELDS
    ]
    joined = with_weekday_hour(
        deduplicate_by_block(join_trip_values(points, summaries))
    )
    return joined.select(*POINT_KEY, *MEASUREMENT_COLUMNS, *addresses, *FEATURES)
