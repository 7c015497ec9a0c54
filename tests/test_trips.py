"""Tests for trip metrics and the trip table against hand-calculated values."""

from datetime import datetime

import pytest

from tests.builders import make_dataframe, make_place, make_track
from wayfold.operators import trips
from wayfold.operators.places import PlaceIndex, enrich_points

# Length of 0.01 degrees of longitude at the equator.
KM_PER_CENTIDEGREE = 1.1131949079


def test_computes_duration_distance_and_speed(spark):
    cases = {
        "straight": (
            [(0, 0, 0), (60, 0, 0.01), (120, 0, 0.02)],
            (2, 2 * KM_PER_CENTIDEGREE, 60 * KM_PER_CENTIDEGREE),
        ),
        "clock goes back": (
            [(300, 0, 0), (0, 0, 0.01)],
            (-5, KM_PER_CENTIDEGREE, -12 * KM_PER_CENTIDEGREE),
        ),
        "30 seconds": ([(0, 0, 0), (30, 0, 0.01)], (0, KM_PER_CENTIDEGREE, 0)),
        "90 seconds": (
            [(0, 0, 0), (90, 0, 0.01)],
            (2, KM_PER_CENTIDEGREE, 30 * KM_PER_CENTIDEGREE),
        ),
        "150 seconds": (
            [(0, 0, 0), (150, 0, 0.01)],
            (2, KM_PER_CENTIDEGREE, 30 * KM_PER_CENTIDEGREE),
        ),
        "one point": ([(0, 0, 0)], (0, 0, None)),
        "parked": ([(0, 5, 5), (300, 5, 5)], (5, 0, 0)),
        "no clock": ([(None, 0, 0), (None, 0, 0.01)], (None, KM_PER_CENTIDEGREE, None)),
    }
    points = make_dataframe(
        spark,
        [row for name, (fixes, _) in cases.items() for row in make_track(name, fixes)],
    )
    rows = (
        trips.trip_metrics(points).select("trip", *trips.TRIP_METRIC_COLUMNS).collect()
    )
    metrics = {trip: tuple(values) for trip, *values in rows}
    assert metrics == {
        name: pytest.approx(expected) for name, (_, expected) in cases.items()
    }


@pytest.mark.parametrize("unit, expected", [("m", 1.117677), ("km", 100.006196)])
def test_3d_distance_includes_elevation_change(spark, unit, expected):
    points = make_dataframe(
        spark, make_track("climb", [(0, 0, 0, 0), (60, 0, 0.01, 100)])
    )
    assert trips.compute_trip_distance_3d(
        points, unit
    ).first().distance_3d == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "time_zone, expected", [(None, ("Monday", 2)), ("America/Bogota", ("Sunday", 21))]
)
def test_weekday_and_hour(spark, time_zone, expected):
    points = make_dataframe(
        spark, make_track("night", [(0, 0, 0)], start=datetime(2024, 1, 1, 2))
    )
    assert (
        trips.with_weekday_hour(points, time_zone).select("weekday", "hour").first()
        == expected
    )


@pytest.fixture(scope="module")
def features(spark):
    """Build the point table for a two-segment trip with no origin suburb and no destination postcode."""
    rows = make_track("t", [(0, 0, 0, None), (60, 0, 0.01, 8)]) + make_track(
        "t", [(120, 0, 0.02), (180, 0, 0.03)], segment=1
    )
    places = [
        make_place(1, 0.0, 0.0, city="A", postcode="007"),
        make_place(2, 0.0, 0.03, town="B", suburb="Quay"),
    ]
    index = PlaceIndex(make_dataframe(spark, places, "places"))
    return trips.point_features(enrich_points(make_dataframe(spark, rows), index))


def test_repeated_step_numbers_do_not_duplicate_rows_or_addresses(features):
    assert [row.city for row in features.orderBy("segment", "step").collect()] == [
        "A",
        None,
        None,
        "B",
    ]


@pytest.mark.parametrize(
    "origin, expected", [("first_non_null", ("Quay", 8)), ("first_row", (None, None))]
)
def test_origin_modes(features, origin, expected):
    (trip,) = trips.trip_table(features, origin).collect()
    assert (trip.origin_suburb, trip.origin_elevation) == expected
    assert (
        trip.origin_postcode,
        trip.destination_postcode,
        trip.destination_elevation,
    ) == ("007", None, None)
    assert trip.distance == pytest.approx(3 * KM_PER_CENTIDEGREE)
