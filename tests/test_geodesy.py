"""Geodesic distances, checked against published values and an independent solver."""

import random

import duckdb
import pytest

from tests.builders import make_arrow_table, make_dataframe
from wayfold.functions.geodesy import geodesic_km
from wayfold.queries import plain_sql

PAIR_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"

# Distances in metres on WGS-84. The nearly antipodal pair is the worked example from Karney (2013).
KNOWN_DISTANCES_METRES = {
    (0, 0, 0, 1): 111_319.491,
    (0, 0, 1, 0): 110_574.389,
    (0, 0, 90, 0): 10_001_965.729,
    (90, 0, -90, 5): 20_003_931.459,
    (0, 179.5, 0, -179.5): 111_319.491,
    (6.25, -75.58, 6.2501, -75.58): 11.059,
    (-37.9510334167, 144.4248678889, -37.6528211389, 143.9264955278): 54_972.271,
    (0, 0, 0, 180): 20_003_931.459,
    (-30, 0, 29.9, 179.8): 19_989_832.828,
}


def compute_distances_km(spark, pairs) -> list[float | None]:
    return [
        km
        for (km,) in make_dataframe(spark, pairs, PAIR_SCHEMA)
        .select(geodesic_km("lat1", "lon1", "lat2", "lon2"))
        .collect()
    ]


def test_matches_published_distances_within_one_millimetre(spark):
    assert compute_distances_km(spark, KNOWN_DISTANCES_METRES) == pytest.approx(
        [metres / 1000 for metres in KNOWN_DISTANCES_METRES.values()], abs=1e-6
    )


def test_coincident_points_have_exactly_zero_distance(spark):
    assert (
        compute_distances_km(
            spark,
            [
                (6.2, -75.5, 6.2, -75.5),
                (5, 180, 5, -180),
                (0, 0, -0.0, 0),
                (90, 0, 90, 50),
            ],
        )
        == [0] * 4
    )


def test_null_coordinate_returns_null(spark):
    assert (
        compute_distances_km(
            spark,
            [(None, 1, 1, 1), (1, None, 50, 1), (1, 1, None, 50), (1, 1, 1, None)],
        )
        == [None] * 4
    )


def test_distances_match_vincenty_at_all_scales(spark):
    rng = random.Random(1)
    point_pairs = []
    for _ in range(2000):
        max_offset = 10 ** rng.uniform(-6, 2)
        lat1 = rng.choice([0, 1e-9, rng.uniform(-90, 90)])
        lon1 = rng.uniform(-180, 180)
        lat2 = lat1 + rng.uniform(-max_offset, max_offset)
        lon2 = lon1 + rng.uniform(-max_offset, max_offset)
        point_pairs.append(
            (lat1, lon1, max(-90, min(90, lat2)), (lon2 + 180) % 360 - 180)
        )
    reference_result = (
        duckdb.connect()
        .register("pairs", make_arrow_table(point_pairs, PAIR_SCHEMA))
        .execute(plain_sql.load_sql("geodesics"))
    )
    expected = {tuple(pair): km for *pair, km in reference_result.fetchall()}
    assert compute_distances_km(spark, expected) == pytest.approx(
        list(expected.values()), rel=5e-9, abs=1e-9
    )
