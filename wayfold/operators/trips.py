"""Transform track points into legs, endpoints, trip metrics, the point table and the trip table.

Points within a trip are ordered by ``(segment, step)``, the recording order, regardless of their timestamps.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    hypot,
    inline,
    lit,
    struct,
    when,
)

from wayfold.functions import clock
from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.functions.geodesy import geodesic_km
from wayfold.functions.numbers import average_speed, speed_kmh
from wayfold.operators.blocks import (
    BLOCK_KEY,
    Scope,
    aggregate_trips,
    join_block_values,
    with_previous,
)
from wayfold.operators.reducers import (
    Measure,
    count_where,
    first_known,
    first_value,
    last_known,
    last_value,
)

MEASUREMENT_COLUMNS = ("time", "latitude", "longitude", "elevation")
ENDPOINT_ROLES = ("origin", "destination")
TRIP_METRIC_COLUMNS = ("elapsed_time", "distance", "average_speed")
FEATURES = ("elapsed_time", "distance", "weekday", "hour", "average_speed")
ENDPOINT_COLUMNS = (*MEASUREMENT_COLUMNS, *ADDRESS_FIELDS, "weekday", "hour")

_STRING_COLUMNS = (*ADDRESS_FIELDS, "weekday")


def leg_km(prefix: str = "") -> Column:
    """Return the geodesic distance in km from the previous point to ``<prefix>latitude``, ``<prefix>longitude``."""
    coord_cols = f"{prefix}latitude", f"{prefix}longitude"
    return geodesic_km(*(f"previous_{name}" for name in coord_cols), *coord_cols)


def direct_distance_km() -> Column:
    """Return the geodesic distance in km from a trip's origin to its destination."""
    return geodesic_km(
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
    )


def leg_seconds() -> Column:
    """Return the seconds elapsed since the previous point."""
    return clock.seconds_between(col("previous_time"), col("time"))


def with_leg_metrics(points: DataFrame, within: Scope = "trip") -> DataFrame:
    """Deduplicate points and add the previous point's values, ``leg_km``, ``leg_seconds`` and ``leg_speed``."""
    return (
        with_previous(
            points,
            [name for name in MEASUREMENT_COLUMNS if name in points.columns],
            within,
        )
        .withColumns(
            {"leg_km": coalesce(leg_km(), lit(0.0)), "leg_seconds": leg_seconds()}
        )
        .withColumn("leg_speed", speed_kmh(col("leg_km"), col("leg_seconds")))
    )


def reduce_trips(points: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Aggregate points to one row per trip. Measures must not depend on legs or be affected by duplicates.

    Only one row per segment is shuffled. Aggregating by segment first also keeps the ordering key numeric,
    which avoids a sort for numeric and timestamp measures.
    """
    segment_aggs = [
        reducer(value, col("step")).alias(name)
        for name, (reducer, value) in measures.items()
    ]
    trip_aggs = [
        reducer(col(name), col("segment")).alias(name)
        for name, (reducer, _) in measures.items()
    ]
    return (
        points.groupBy("trip", "segment")
        .agg(*segment_aggs)
        .groupBy("trip")
        .agg(*trip_aggs)
    )


def get_first_last_values(
    points: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Return the first and last non-null value of each column per trip, as ``first_*`` and ``last_*``."""
    first_measures = {
        f"first_{name}": Measure(first_known, col(name)) for name in columns
    }
    last_measures = {f"last_{name}": Measure(last_known, col(name)) for name in columns}
    return reduce_trips(points, first_measures | last_measures)


def endpoint_measures() -> dict[str, Measure]:
    """Return the measures for a trip's start and end positions and times.

    ``origin_*`` is the first non-null value of each column, while ``destination_*`` comes from the last
    point, including nulls. ``start_time`` and ``end_time`` are the first and last non-null timestamps.
    """
    columns = ("segment", "step", *MEASUREMENT_COLUMNS)
    return {
        "start_time": Measure(first_known, col("time")),
        "end_time": Measure(last_known, col("time")),
        **{f"origin_{name}": Measure(first_known, col(name)) for name in columns},
        **{f"destination_{name}": Measure(last_value, col(name)) for name in columns},
    }


def trip_ends(points: DataFrame) -> DataFrame:
    """Return one row per trip with its ``endpoint_measures``."""
    return reduce_trips(points, endpoint_measures())


def get_trip_endpoints(
    points: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Return two rows per trip, with ``role`` ``'origin'`` and ``'destination'``, even for single-point trips."""
    endpoint_structs = [
        struct(
            lit(role).alias("role"),
            *(col(f"{role}_{name}").alias(name) for name in columns),
        )
        for role in ENDPOINT_ROLES
    ]
    return trip_ends(points).select("trip", inline(array(*endpoint_structs)))


def get_first_and_last_points(points: DataFrame) -> DataFrame:
    """Return each trip's first and last point with nulls preserved, or one row if they are the same point."""
    columns = ("segment", "step", *MEASUREMENT_COLUMNS)
    reducers = {"first": first_value, "last": last_value}
    measures = {
        f"{prefix}_{name}": Measure(reducer, col(name))
        for prefix, reducer in reducers.items()
        for name in columns
    }
    point_structs = [
        struct(*(col(f"{prefix}_{name}").alias(name) for name in columns))
        for prefix in reducers
    ]
    return reduce_trips(points, measures).select(
        "trip", inline(array_distinct(array(*point_structs)))
    )


def trip_metrics(points: DataFrame) -> DataFrame:
    """Compute each trip's point count, ``endpoint_measures``, duration (min), distance (km) and speed (km/h).

    Duration includes pauses, and distance includes the legs between segments. Speed is derived from the
    duration in whole minutes, so the three published metrics are consistent with each other.
    """
    return _aggregate_trip_metrics(
        points, {"points": count_where(), **endpoint_measures()}
    )


def _aggregate_trip_metrics(
    points: DataFrame, measures: Mapping[str, Measure], per_block: bool = False
) -> DataFrame:
    trips = aggregate_trips(
        points,
        measures,
        ["latitude", "longitude"],
        {"distance": leg_km()},
        per_block=per_block,
    )
    return with_duration_and_speed(trips)


def with_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Add ``elapsed_time`` and ``average_speed`` from ``start_time``, ``end_time`` and ``distance``."""
    with_duration = trips.withColumn(
        "elapsed_time", clock.minutes_between(col("start_time"), col("end_time"))
    )
    return with_duration.withColumn(
        "average_speed", average_speed(col("distance"), col("elapsed_time"))
    )


def compute_trip_distance_3d(
    points: DataFrame, elevation_unit: Literal["m", "km"] = "m"
) -> DataFrame:
    """Compute each trip's 2D ``distance`` and elevation-adjusted ``distance_3d``, in km.

    A leg with a null elevation at either end is treated as flat.
    """
    units_per_km = {"m": 1000, "km": 1}[elevation_unit]
    elevation_delta_km = coalesce(
        (col("elevation") - col("previous_elevation")) / units_per_km, lit(0.0)
    )
    return aggregate_trips(
        points,
        {},
        linked=["latitude", "longitude", "elevation"],
        leg_totals={
            "distance": leg_km(),
            "distance_3d": hypot(leg_km(), elevation_delta_km),
        },
    )


def with_weekday_hour(points: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``weekday`` and ``hour`` from the recorded time, converted from UTC to ``time_zone`` if given."""
    time = clock.local_time(col("time"), lit(time_zone)) if time_zone else col("time")
    return points.withColumns(
        {"weekday": clock.weekday_name(time), "hour": clock.hour_of_day(time)}
    )


def point_features(enriched: DataFrame) -> DataFrame:
    """Build the point table by adding weekday, hour and trip metrics to the enriched points."""
    time_measures = {
        name: endpoint_measures()[name] for name in ("start_time", "end_time")
    }
    metrics = _aggregate_trip_metrics(enriched, time_measures, per_block=True).select(
        *BLOCK_KEY, *TRIP_METRIC_COLUMNS
    )
    return with_weekday_hour(join_block_values(enriched, metrics)).select(
        *enriched.columns, *FEATURES
    )


def trip_table(
    features: DataFrame,
    origin: Literal["first_non_null", "first_row"] = "first_non_null",
) -> DataFrame:
    """Build the trip table by aggregating the point table to one origin-destination row per trip.

    Destination columns come from the last point, including nulls. By default each origin column is the
    trip's first non-null value, so an origin with a null suburb gets the destination's suburb.
    ``'first_row'`` uses the first point instead, including nulls.
    """
    origin_reducer = {"first_non_null": first_known, "first_row": first_value}[origin]
    measures = {
        **{
            name: Measure(first_value, col(name))
            for name in ("step", *TRIP_METRIC_COLUMNS)
        },
        **{
            f"origin_{name}": Measure(origin_reducer, col(name))
            for name in ENDPOINT_COLUMNS
        },
        **{
            f"destination_{name}": Measure(last_value, col(name))
            for name in ENDPOINT_COLUMNS
        },
    }
    # Aggregating string columns would sort every point. Group by them first and pre-aggregate each measure
    # to a value and its source step, so the final aggregation only compares a few rows.
    step, partial_aggs = col("step"), []
    for name, (reducer, value) in measures.items():
        is_string = name.partition("_")[2] in _STRING_COLUMNS
        source_step = when(value.isNotNull(), step) if reducer is first_known else step
        partial_aggs.append(
            (value if is_string else reducer(value, step)).alias(f"{name}_value")
        )
        partial_aggs.append(reducer(source_step, step).alias(f"{name}_at"))
    pre_aggregated = features.groupBy("trip", "segment", *_STRING_COLUMNS).agg(
        *partial_aggs
    )
    final_aggs = [
        reducer(col(f"{name}_value"), struct("segment", f"{name}_at")).alias(name)
        for name, (reducer, _) in measures.items()
    ]
    return pre_aggregated.groupBy("trip").agg(*final_aggs)
