"""Movement analytics within trips: ride sessionization, moving speed, stops, elevation gain and city visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wayfold.functions import clock
from wayfold.functions.numbers import speed_kmh
from wayfold.operators.blocks import (
    POINT_KEY,
    collapse_runs,
    deduplicate_by_block,
    aggregate_trips,
    with_previous,
)
from wayfold.operators.places import PlaceIndex
from wayfold.operators.reducers import (
    Measure,
    first_known,
    first_value,
    highest,
    last_known,
    lowest,
    total,
)
from wayfold.operators.trips import leg_km, leg_seconds, with_leg_metrics
from wayfold.scratch import materialize

_POSITION_COLUMNS = ("latitude", "longitude")


def _filter_timed_points(points: DataFrame) -> DataFrame:
    return points.filter(col("time").isNotNull()).drop("elevation")


def _time_span_measures(
    start_alias: str = "start_time", end_alias: str = "end_time"
) -> dict[str, Measure]:
    return {
        start_alias: Measure(first_known, col("time")),
        end_alias: Measure(last_known, col("time")),
    }


def split_at_pauses(points: DataFrame, pause_seconds: float = 600.0) -> DataFrame:
    """Sessionize each trip's timestamped points, returning one row per ride.

    A new ride starts after a gap longer than ``pause_seconds`` or when the timestamp decreases.
    """
    is_same_ride = coalesce(col("leg_seconds").between(0, pause_seconds), lit(False))
    distance = Measure(total, when(is_same_ride, col("leg_km")).otherwise(0.0))
    rides = collapse_runs(
        with_leg_metrics(_filter_timed_points(points)),
        ~is_same_ride,
        {**_time_span_measures(), "distance": distance},
    )
    return rides.select(
        "trip", col("run").alias("ride"), "start_time", "end_time", "points", "distance"
    )


def aggregate_timed_legs(
    points: DataFrame, measures: dict[str, Measure], leg_totals: dict[str, Column]
) -> DataFrame:
    """Apply ``aggregate_trips`` to the legs between timestamped points.

    ``leg_totals`` may reference ``km`` and ``seconds``. The ``measures`` are still computed over
    all points, and trips without timestamps still produce a row.
    """
    timed_columns = {
        f"timed_{name}": when(col("time").isNotNull(), col(name))
        for name in _POSITION_COLUMNS
    }
    return aggregate_trips(
        points.withColumns(timed_columns),
        measures,
        linked=["time", *timed_columns],
        leg_values={"km": leg_km("timed_"), "seconds": leg_seconds()},
        leg_totals=leg_totals,
        skip_nulls=True,
    )


def moving_speed(
    points: DataFrame, pause_seconds: float = 300.0, min_kmh: float = 1.0
) -> DataFrame:
    """Compute each trip's moving, stationary and paused seconds, and its distance and speed while moving."""
    km, seconds = col("km"), col("seconds")
    speed = when(seconds <= pause_seconds, speed_kmh(km, seconds))
    totals = {
        "moving_seconds": when(speed >= min_kmh, seconds),
        "standing_seconds": when(speed < min_kmh, seconds),
        "paused_seconds": when(seconds > pause_seconds, seconds),
        "moving_km": when(speed >= min_kmh, km),
    }
    trips = aggregate_timed_legs(points, {}, totals)
    return trips.withColumn(
        "moving_speed", speed_kmh(col("moving_km"), col("moving_seconds"))
    )


def detect_stops(
    points: DataFrame,
    index: PlaceIndex,
    max_metres_per_second: float = 0.5,
    min_seconds: float = 120.0,
) -> DataFrame:
    """Return one row per stationary period within a segment, with the city and suburb of its first point."""
    seconds = col("leg_seconds")
    is_stationary = (seconds >= 0) & (
        col("leg_km") * 1000 <= max_metres_per_second * seconds
    )
    measures = _time_span_measures() | {
        name: Measure(first_value, col(name)) for name in _POSITION_COLUMNS
    }
    legs = with_leg_metrics(_filter_timed_points(points), within="segment")
    stationary_runs = collapse_runs(
        legs,
        ~is_stationary.eqNullSafe(True),
        measures,
        "segment",
        skip_single_points=True,
    )
    stops = stationary_runs.filter(
        clock.seconds_between(col("start_time"), col("end_time")) >= min_seconds
    )
    return index.locate(
        stops.select(
            *POINT_KEY, "start_time", "end_time", "points", *_POSITION_COLUMNS
        ),
        ["city", "suburb"],
    )


def elevation_gain(points: DataFrame) -> DataFrame:
    """Compute each trip's total ascent, total descent and elevation range; all are null without elevation data."""
    elevation = col("elevation")
    delta = elevation - col("previous_elevation")
    trips = aggregate_trips(
        points,
        {
            "lowest_m": Measure(lowest, elevation),
            "highest_m": Measure(highest, elevation),
        },
        linked=["elevation"],
        leg_totals={
            "ascent_m": when(delta > 0, delta),
            "descent_m": when(delta < 0, -delta),
        },
        skip_nulls=True,
    )
    totals = [
        when(col("lowest_m").isNotNull(), col(name)).alias(name)
        for name in ("ascent_m", "descent_m")
    ]
    return trips.select("trip", *totals, "lowest_m", "highest_m")


def city_visits(points: DataFrame, index: PlaceIndex) -> DataFrame:
    """Return one row per run of consecutive trip points with the same city (including null), numbered in order."""
    geocoded = materialize(
        index.locate(deduplicate_by_block(points.drop("elevation")), ["city"]).drop(
            *_POSITION_COLUMNS
        )
    )
    is_new_visit = col("previous_seen").isNull() | ~col("city").eqNullSafe(
        col("previous_city")
    )
    visits = collapse_runs(
        with_previous(geocoded.withColumn("seen", lit(True)), ["city", "seen"]),
        is_new_visit,
        {
            "city": Measure(first_value, col("city")),
            **_time_span_measures("entered_at", "left_at"),
        },
    )
    return visits.select(
        "trip", col("run").alias("visit"), "city", "points", "entered_at", "left_at"
    )
