"""Boundary conditions at each job's thresholds, with hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import at, make_dataframe, make_place, make_track
from tests.compare import assert_same_rows
from wayfold.analytics import demand, movement, quality, rides, speed
from wayfold.operators import resample
from wayfold.operators.places import PlaceIndex
from wayfold.operators.trips import trip_ends, trip_metrics

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_stationary_track(trip: str, offsets_seconds) -> list[tuple]:
    return make_track(trip, [(offset, 1, 1) for offset in offsets_seconds])


def test_rides_split_on_gap_over_ten_minutes_or_out_of_order_timestamp(spark):
    rides_df = movement.split_at_pauses(
        make_dataframe(
            spark, make_stationary_track("t", [0, 600, None, 600, 1200.001, 1200])
        )
    )
    assert_same_rows(rides_df.select("ride", "points"), [(0, 3), (1, 1), (2, 1)])


def test_stop_requires_at_least_two_minutes(spark):
    points_df = make_dataframe(
        spark,
        make_stationary_track("stop", range(0, 121, 20))
        + make_stationary_track("too short", [0, 119.999]),
    )
    stops_df = movement.detect_stops(
        points_df,
        PlaceIndex(
            make_dataframe(spark, [make_place(1, 1.0, 1.0, town="Elm")], "places")
        ),
    )
    assert_same_rows(
        stops_df, [("stop", 0, 0, at(0), at(120), 7, 1.0, 1.0, "Elm", None)]
    )


def test_back_to_back_trips_are_not_concurrent(spark):
    midnight = 14 * 3600
    rows = (
        make_stationary_track("a", [0, 60])
        + make_stationary_track("b", [60, midnight])
        + make_stationary_track("c", [midnight - 1, midnight + 1])
    )
    expected = [
        (date(2023, 3, 3), 3, 2, at(midnight - 1)),
        (date(2023, 3, 4), 1, 1, at(midnight)),
    ]
    assert_same_rows(
        demand.peak_concurrent_trips(trip_ends(make_dataframe(spark, rows))), expected
    )


def test_interpolation_crosses_hour_boundary_and_antimeridian_but_skips_long_gaps(
    spark,
):
    points_df = make_dataframe(
        spark, make_track("t", [(-10, 0, 179, 0), (30, 4, -177, 8), (330.5, 9, 0, 0)])
    )
    expected = [
        ("t", 0, at(0), 1.0, -180.0, 2.0, True),
        ("t", 0, at(30), 4.0, -177.0, 8.0, False),
    ]
    assert_same_rows(resample.interpolate_tracks(points_df), expected)


def test_shared_ride_requires_five_matching_points_and_half_of_each_trip(spark):
    offsets = [60 * minute for minute in range(11)]
    rows = (
        make_stationary_track("five", offsets[:5])
        + make_stationary_track("four", offsets[:4])
        + make_stationary_track("copy", offsets[:5])
    )
    rows += make_stationary_track("ten", [offset + 15 for offset in offsets[:10]])
    rows += make_stationary_track("eleven", [offset - 15 for offset in offsets])
    rows += make_stationary_track(
        "just too early", [offset - 15.000001 for offset in offsets[:5]]
    )
    expected = [
        ("copy", "five", 5, 5, 5, 5),
        ("copy", "ten", 5, 5, 5, 10),
        ("five", "ten", 5, 5, 5, 10),
    ]
    assert_same_rows(rides.shared_rides(make_dataframe(spark, rows)), expected)


def test_same_values_in_different_columns_are_not_duplicates(spark):
    rows = make_track("a", [(None, 1, 2, 3), (None, 4, 5, None)]) + make_track(
        "b", [(None, 1, 2, None), (None, 3, 4, 5)]
    )
    assert_same_rows(
        quality.duplicate_recordings(make_dataframe(spark, rows)),
        [("a", "a", 1), ("b", "b", 1)],
    )


def test_trip_summary_supports_grouping_by_any_trip_column(spark):
    rows = (
        make_stationary_track("a", [0, 60])
        + make_stationary_track("b", [0, 240])
        + make_stationary_track("c", [None])
    )
    summary_df = speed.trip_summary(
        trip_metrics(make_dataframe(spark, rows)), by=["points"]
    ).filter("measure = 'elapsed_time'")
    assert_same_rows(
        summary_df.select("points", "trips", "known", "median"),
        [(1, 1, 0, None), (2, 2, 2, 2.5)],
    )
