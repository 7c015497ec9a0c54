"""The nearest-place spatial join, checked against a brute-force search."""

import random

import pytest

from tests.brute_force import great_circle_km, wrap_longitude
from tests.builders import make_dataframe, make_place
from tests.compare import assert_same_rows
from wayfold import settings
from wayfold.operators.places import PlaceIndex
from wayfold.session import session_settings

POSITION_SCHEMA = "latitude double, longitude double"
CENTRES = [(0, 0), (45, 179.999), (-16, -180), (68, 23), (89.995, 0), (-90, 0)]


@pytest.fixture(params=[1 << 26, 0], ids=["broadcast", "shuffled"], autouse=True)
def either_join(spark, request):
    with session_settings(spark, {settings.BROADCAST_BYTES: request.param}):
        yield


def random_positions(
    rng: random.Random, count: int, stddev: float
) -> list[tuple[float, float]]:
    positions = []
    for latitude, longitude in rng.choices(CENTRES, k=count):
        lon_offset = (
            rng.uniform(-180, 180) if abs(latitude) > 89 else rng.gauss(0, stddev)
        )
        positions.append(
            (
                max(-89.9999, min(89.9999, latitude + rng.gauss(0, stddev))),
                wrap_longitude(longitude + lon_offset),
            )
        )
    return positions


@pytest.mark.parametrize("max_km", [0.5, 40])
def test_matches_brute_force_search(spark, max_km):
    rng = random.Random(max_km)
    place_coords = random_positions(rng, 300, max_km / 50)
    positions = random_positions(rng, 1500, max_km / 40)
    expected = []
    for position in positions:
        km, place_id = min(
            (round(great_circle_km(position, coords), 9), i)
            for i, coords in enumerate(place_coords)
        )
        expected.append((*position, place_id if km <= max_km else None))
    assert 100 < sum(place_id is None for *_, place_id in expected) < 1400

    place_index = PlaceIndex(
        make_dataframe(
            spark,
            [make_place(i, *coords) for i, coords in enumerate(place_coords)],
            "places",
        ),
        max_km,
    )
    assert_same_rows(
        place_index.locate(
            make_dataframe(spark, positions, POSITION_SCHEMA), ["place_id"]
        ),
        expected,
    )


def test_breaks_ties_by_lowest_id_and_keeps_unmatched_rows(spark):
    places = [
        make_place(9, 10.0, 20.001),
        make_place(4, 10.0, 19.999),
        make_place(6, 10.0, 19.999),
        make_place(1, None, 20.0),
    ]
    positions_df = make_dataframe(
        spark,
        [(1, 10, 20), (2, 10, 20), (3, None, 20), (4, 50, 50)],
        f"id bigint, {POSITION_SCHEMA}",
    )
    located_df = PlaceIndex(make_dataframe(spark, places, "places")).locate(
        positions_df, ["place_id"]
    )
    assert_same_rows(located_df.select("place_id"), [(4,), (4,), (None,), (None,)])
