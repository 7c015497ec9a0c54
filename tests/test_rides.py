"""Tests for shared ride detection: parity with a brute-force reference and scalability on dense data."""

import cmath
import itertools
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.builders import make_dataframe, make_track
from tests.compare import assert_same_rows
from tests.executions import rows_shuffled
from wayfold.analytics import rides
from wayfold.operators.blocks import with_block_key


def matched(points, other_points) -> int:
    def is_match(a, b) -> bool:
        return (
            abs((a.time - b.time).total_seconds()) <= 15
            and brute_force.great_circle_km(a[4:6], b[4:6]) <= 0.1
        )

    return sum(
        any(is_match(point, other) for other in other_points) for point in points
    )


def test_shared_rides_match_brute_force_for_partial_overlaps(spark, as_if_large):
    rng, rows = random.Random(1), []
    for trip in range(50):
        start, interval, longitude = (
            rng.randrange(200),
            rng.choice([5, 15, 20]),
            rng.uniform(0, 0.002),
        )
        times = range(start, start + rng.randrange(60, 300), interval)
        rows += make_track(
            f"{trip}",
            [(t, t / 20_000 + rng.gauss(0, 0.0004), longitude) for t in times],
        )
    expected = []
    for (trip_a, points_a), (trip_b, points_b) in itertools.combinations(
        brute_force.group_by_trip(rows).items(), 2
    ):
        counts = (
            matched(points_a, points_b),
            len(points_a),
            matched(points_b, points_a),
            len(points_b),
        )
        if counts[0] >= max(5, counts[1] / 2) and counts[2] >= max(5, counts[3] / 2):
            expected.append((trip_a, trip_b, *counts))
    assert len(expected) > 50
    assert_same_rows(rides.shared_rides(make_dataframe(spark, rows)), expected)


@pytest.mark.parametrize("trips", [1000, 8000])
def test_candidate_pairs_exclude_trips_sharing_only_an_origin(spark, trips):
    rows = []
    for trip in range(trips):
        heading = cmath.rect(10, trip // 2 * 4 * cmath.pi / trips)
        positions = [0j, 0j, *(heading * (1 + n / 1000) for n in range(18))]
        rows += make_track(
            f"{trip}",
            [
                (20 * n, position.imag, position.real)
                for n, position in enumerate(positions)
            ],
        )
    tolerance = rides._MatchTolerance(seconds=15, km=0.1)
    candidates_df = rides._find_candidate_pairs(
        tolerance.visits(with_block_key(make_dataframe(spark, rows))),
        tolerance,
        min_points=5,
        min_share=0.5,
    )
    assert_same_rows(
        candidates_df, [(f"{trip}", f"{trip ^ 1}") for trip in range(trips)]
    )


def test_crossing_trips_do_not_shuffle_points_per_pair(spark, as_if_large):
    # On a grid, every northbound trip meets every eastbound one exactly once.
    rows, streets = [], range(40)
    for street in streets:
        rows += make_track(
            f"north {street}",
            [(60 * (n + street), 40 + n / 100, 30 + street / 100) for n in streets],
        )
        rows += make_track(
            f"east {street}",
            [(60 * (n + street), 40 + street / 100, 30 + n / 100) for n in streets],
        )
    with rows_shuffled(spark) as shuffle_row_counts:
        assert rides.shared_rides(make_dataframe(spark, rows)).collect() == []
    assert len(rows) < sum(shuffle_row_counts) < len(rows) * len(streets) / 3


def test_hotspot_points_count_towards_shared_ride(spark, as_if_large):
    rows = []
    for trip in range(100):
        latitudes = [1] * 4 + [2 + trip // 2 / 10] + [20 + trip / 10] * 5
        rows += make_track(
            f"{trip:02}",
            [(60 * n, latitude, 1) for n, latitude in enumerate(latitudes)],
        )
    expected = [
        (f"{trip:02}", f"{trip + 1:02}", 5, 10, 5, 10) for trip in range(0, 100, 2)
    ]
    assert_same_rows(rides.shared_rides(make_dataframe(spark, rows)), expected)


def test_duplicate_trip_pairs_are_spread_across_partitions(spark):
    rows = [
        point
        for trip in range(1000)
        for point in make_track(f"{trip}", [(n, 1, 1) for n in range(5)])
    ]
    by_partition = rides.shared_rides(make_dataframe(spark, rows)).groupBy(
        spark_partition_id()
    )
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert (
        sum(partition_sizes) == 1000 * 999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
