"""Detect anomalous trips: detours, off-route travel and unusual speeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    forall,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from wayfold.analytics.quality import drop_invalid_positions
from wayfold.analytics.routes import distinct_trip_cells
from wayfold.operators.frames import keep_first
from wayfold.operators.places import PlaceIndex, locate_ends
from wayfold.operators.sizing import splittable
from wayfold.operators.trips import ENDPOINT_ROLES, direct_distance_km, trip_metrics
from wayfold.scratch import materialize, materialize_to_parquet

PEER_LEVELS = ("suburbs", "cities", "all")

# Minimum spread for each signal, so that a few near-identical peers don't make every trip an outlier.
_MIN_SPREADS = {"detour": 0.12, "off_route": 0.12, "speed": 0.6}
# Added to both distances, so that a short round trip doesn't get an extreme detour ratio.
_SLACK_KM = 0.3
_RARE_SHARE = 0.02
_IQR_PER_SIGMA = 1.349
_ENDPOINT_ADDRESS_COLUMNS = [
    f"{role}_{name}" for role in ENDPOINT_ROLES for name in ("city", "suburb")
]


def score_route_anomalies(
    points: DataFrame,
    index: PlaceIndex,
    min_peers: int = 8,
    threshold: float = 3.5,
    cells_per_degree: int = 200,
) -> DataFrame:
    """Score each trip against its peer group, after dropping invalid positions.

    Peers are the trips between the same two suburbs, in either direction. With fewer than ``min_peers``,
    the group falls back to trips between the same cities, then to all trips. Three signals are compared
    with the group median: ``detour_ratio`` (travelled over direct distance), ``off_route_share`` (the
    fraction of the trip's cells that peers rarely visit) and speed. ``score`` is the largest robust z-score.
    Above ``threshold``, a trip is flagged ``is_unusual`` and ``reason`` names the signal.
    The all-trips group has no typical route, so the off-route signal is ignored at that level.
    """
    valid_points = materialize_to_parquet(
        drop_invalid_positions(points), "true-positions"
    )
    trips = materialize(_build_route_features(valid_points, index))

    members = trips.select(
        "*", posexplode(_peer_group_keys()).alias("level", "group")
    ).dropna(subset="group")
    peer_counts = splittable(
        members.groupBy("group").agg((count("*") - 1).alias("peers"))
    )
    is_global_group = col("level") == len(PEER_LEVELS) - 1
    members = materialize(
        members.join(peer_counts, "group").filter(
            (col("peers") >= min_peers) | is_global_group
        )
    )
    signals = materialize(
        members.join(
            _off_route_shares(
                members, distinct_trip_cells(valid_points, cells_per_degree)
            ),
            ["trip", "group"],
        )
        .withColumn("detour", log("detour_ratio"))
        .withColumn("off_route", when(~is_global_group, col("off_route_share")))
        .withColumn("speed", log("average_speed"))
    )

    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        for name in _MIN_SPREADS
    ]
    baselines = splittable(signals.groupBy("group").agg(*quartiles))
    trips_with_baselines = keep_first(signals, ["trip"], ["level"]).join(
        baselines, "group"
    )
    deviations = [
        struct(_deviation_score(name).alias("score"), lit(name).alias("reason"))
        for name in _MIN_SPREADS
    ]
    is_unusual = col("worst.score") > threshold
    return trips_with_baselines.withColumn("worst", greatest(*deviations)).select(
        "trip",
        *_ENDPOINT_ADDRESS_COLUMNS,
        get(lit(list(PEER_LEVELS)), "level").alias("peer_level"),
        "peers",
        "distance",
        "detour_ratio",
        exp(col("detour_quartiles")[1]).alias("usual_detour_ratio"),
        "off_route_share",
        "average_speed",
        exp(col("speed_quartiles")[1]).alias("usual_speed"),
        "worst.score",
        is_unusual.alias("is_unusual"),
        when(is_unusual, col("worst.reason")).alias("reason"),
    )


def _build_route_features(points: DataFrame, index: PlaceIndex) -> DataFrame:
    detour_ratio = (col("distance") + _SLACK_KM) / (direct_distance_km() + _SLACK_KM)
    trips = trip_metrics(points).withColumn("detour_ratio", detour_ratio)
    return locate_ends(
        trips, index, ["distance", "average_speed", "detour_ratio"], ["city", "suburb"]
    )


def _peer_group_keys() -> Column:
    """Build a grouping key for each of the ``PEER_LEVELS``, null where an address is missing."""

    def endpoint_pair_key(*fields: str) -> Column:
        endpoints = [
            array(*(f"{role}_{field}" for field in fields)) for role in ENDPOINT_ROLES
        ]
        return when(
            forall(concat(*endpoints), lambda name: name.isNotNull()),
            to_json(sort_array(array(*endpoints))),
        )

    return array(
        endpoint_pair_key("city", "suburb"), endpoint_pair_key("city"), lit("all")
    )


def _off_route_shares(members: DataFrame, cells: DataFrame) -> DataFrame:
    visits = members.select("trip", "group", "peers").join(cells, "trip")
    peer_visit_counts = visits.groupBy("group", "peers", "cell").agg(
        (count("*") - 1).alias("others")
    )
    rare_cells = peer_visit_counts.filter(
        col("others") <= least(_RARE_SHARE * col("peers"), lit(2))
    ).drop("peers")
    grouped_visits = visits.join(
        splittable(rare_cells), ["group", "cell"], "left"
    ).groupBy("trip", "group")
    return grouped_visits.agg((count("others") / count("*")).alias("off_route_share"))


def _deviation_score(signal: str) -> Column:
    q1, median, q3 = (col(f"{signal}_quartiles")[i] for i in range(3))
    z_score = (col(signal) - median) / greatest(
        (q3 - q1) / _IQR_PER_SIGMA, lit(_MIN_SPREADS[signal])
    )
    return greatest(F.abs(z_score) if signal == "speed" else z_score, lit(0.0))
