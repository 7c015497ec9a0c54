"""Approximate queries and samples must stay within their stated error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import brute_force
from tests.builders import make_dataframe, read_table_rows, make_track
from tests.compare import assert_same_rows, run_reference_sql
from tests.executions import rows_shuffled
from wayfold.analytics import routes, sampling, sketches
from wayfold.operators.trips import trip_ends
from wayfold.queries import jobs, maps, reports


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_speed_quantiles_are_within_rank_error_bound(spark, folder):
    speeds_by_hour = defaultdict(list)
    for leg in run_reference_sql(folder, "all_legs"):
        if leg["in_segment"] and 0 < (leg["seconds"] or 0) <= 300:
            speeds_by_hour[leg["time"].hour].append(leg["km"] / leg["seconds"] * 3600)
    result = reports.approx_speed_quantiles(spark, folder).collect()
    assert {row.hour: row.legs for row in result} == {
        hour: len(values) for hour, values in speeds_by_hour.items()
    }
    for hour, leg_count, *estimates in result:
        sorted_speeds = sorted(speeds_by_hour[hour])
        for quantile, estimate in zip((0.5, 0.85, 0.95), estimates):
            low = math.floor((quantile - 0.001) * leg_count) - 1
            high = math.ceil((quantile + 0.001) * leg_count)
            assert (
                sorted_speeds[max(low, 0)] - 1e-4
                <= estimate
                <= sorted_speeds[min(high, leg_count - 1)] + 1e-4
            )


def test_approx_trips_per_cell_is_within_tolerance(spark, folder):
    exact_counts = Counter(
        key
        for points in brute_force.group_by_trip(
            read_table_rows(folder, "track_points"), timed=True
        ).values()
        for key in {
            (*point.cell(100), period)
            for point in points
            for period in (f"{point.time:%Y-%m}", "all")
        }
    )
    estimates = {
        tuple(key): trip_count
        for *key, trip_count in maps.approx_trips_per_cell(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_sketches_have_bounded_size_and_deduplicate_trips_across_days(spark):
    points_df = spark.range(100_000).selectExpr(
        "string(id % 50000) AS trip",
        "timestamp_ntz '2023-03-30' + make_dt_interval(int(id div 25000)) AS time",
        "1D AS latitude",
        "1D AS longitude",
    )
    daily_sketches_df = sketches.daily_trip_sketches(points_df)
    assert max(len(row.sketch) for row in daily_sketches_df.collect()) < 8300
    estimates = {
        row.period: row.approx_trips
        for row in sketches.trips_per_cell(daily_sketches_df).collect()
    }
    assert estimates == pytest.approx(
        dict.fromkeys(["2023-03", "2023-04", "all"], 50_000), rel=0.05
    )


def test_approx_frequent_moves_match_exact_counts(spark, folder):
    move_counts = Counter(
        (*a.cell(200), *b.cell(200))
        for points in brute_force.group_by_segment(
            read_table_rows(folder, "track_points")
        ).values()
        for a, b in pairwise(points)
        if a.cell(200) != b.cell(200)
    )
    expected = [
        (*move, count)
        for move, count in move_counts.items()
        if 1000 * count >= move_counts.total()
    ]
    assert_same_rows(maps.approx_frequent_moves(spark, folder), expected)


def assert_finds_similar_trips(result_df, rows) -> None:
    trip_cells = {
        trip: {point.cell(200) for point in points}
        for trip, points in brute_force.group_by_trip(rows).items()
    }
    trip_cells = {trip: cells for trip, cells in trip_cells.items() if len(cells) >= 5}

    def jaccard_similarity(a: str, b: str) -> float:
        return (
            len(trip_cells[a] & trip_cells[b]) / len(trip_cells[a] | trip_cells[b])
            if a != b
            else 0
        )

    matches = result_df.collect()
    assert all(
        row.similarity == jaccard_similarity(row.trip, row.similar_trip) >= 0.7
        for row in matches
    )
    expected_trips = [
        a
        for a in trip_cells
        if any(jaccard_similarity(a, b) >= 0.7 for b in trip_cells)
    ]
    assert len(matches) == len({row.trip for row in matches}) == len(expected_trips) > 0


def test_approx_similar_routes_match_brute_force(spark, folder):
    assert_finds_similar_trips(
        maps.approx_similar_routes(spark, folder),
        read_table_rows(folder, "track_points"),
    )


def test_similar_routes_finds_single_match_among_many_overlapping_trips(spark):
    rng, rows = random.Random(1), []
    for pair_id in range(300):
        shared_cells = [*range(10), *rng.sample(range(10, 9000), 5)]
        for suffix in "ab":
            cells = shared_cells + rng.sample(range(9000, 17000), 2)
            rows += make_track(
                f"{pair_id}{suffix}", [(None, (cell + 0.5) / 200, 1) for cell in cells]
            )
    assert_finds_similar_trips(routes.similar_routes(make_dataframe(spark, rows)), rows)


@pytest.mark.parametrize("pairs", [2000, 8000])
def test_prefix_filter_keeps_near_threshold_matches_and_prunes_other_pairs(
    spark, pairs
):
    # Each trip has 16 cells common to all trips, 1 shared only with its match and 3 unique cells.
    # Jaccard similarity is 0.739 for matching pairs and 0.667 for all others.
    cell_expr = "CASE WHEN id % 20 < 16 THEN id % 20 WHEN id % 20 = 16 THEN id - id % 40 + 16 ELSE id END"
    cells_df = spark.range(40 * pairs).selectExpr(
        "string(id DIV 20) AS trip", f"{cell_expr} AS cell"
    )
    points_df = cells_df.selectExpr(
        "trip",
        "(cell DIV 99 + 0.5D) / 200 AS latitude",
        "(cell % 99 + 0.5D) / 200 AS longitude",
    )
    assert_same_rows(
        routes.similar_routes(points_df),
        [(str(n), str(n ^ 1), 17 / 23) for n in range(2 * pairs)],
    )
    prefix_cells_df = routes._select_prefix_cells(cells_df, 0.7, 5)
    assert (
        routes._prefix_candidate_pairs(prefix_cells_df, prefix_cells_df, 0.7).count()
        == 2 * pairs
    )


def test_similar_routes_avoids_quadratic_shuffle_for_overlapping_dissimilar_trips(
    spark, as_if_large
):
    rng, trip_count = random.Random(1), 1500
    trip_cells = [rng.sample(range(40), 12) for _ in range(trip_count - 1)]
    trip_cells.append([*trip_cells[0][1:], 40])
    rows = [
        row
        for n, cells in enumerate(trip_cells)
        for row in make_track(f"{n}", [(None, (y + 0.5) / 200, 1) for y in cells])
    ]
    with rows_shuffled(spark) as shuffle_row_counts:
        assert_finds_similar_trips(
            routes.similar_routes(make_dataframe(spark, rows)), rows
        )
    assert trip_count < sum(shuffle_row_counts) < 500 * trip_count


def test_stratified_sample_keeps_ten_percent_of_trips_per_hour_with_all_points(
    spark, folder, tmp_path
):
    trips = brute_force.group_by_trip(read_table_rows(folder, "track_points"))
    hours = {
        trip: next((point.time.hour for point in points if point.time), None)
        for trip, points in trips.items()
    }
    stratum_sizes = Counter(hours.values())
    sample_sizes = {hour: math.ceil(size / 10) for hour, size in stratum_sizes.items()}

    sample = jobs.sample_trips_by_hour(
        spark, folder, str(tmp_path / "sample")
    ).collect()
    assert Counter(row.hour for row in sample) == sample_sizes
    sampled_ids = {row.trip for row in sample}
    assert_same_rows(
        sample,
        [
            (
                t,
                hours[t],
                len(trips[t]),
                stratum_sizes[hours[t]] / sample_sizes[hours[t]],
            )
            for t in sampled_ids
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sample/run-1"),
        [point for trip in sampled_ids for point in trips[trip]],
    )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    rows = read_table_rows(data_dir, "track_points")
    baseline, reordered, reseeded = (
        set(
            sampling.sample_trips(
                trip_ends(make_dataframe(spark, input_rows)), seed=seed
            ).collect()
        )
        for input_rows, seed in [(rows, 1), (rows[::-1], 1), (rows, 2)]
    )
    assert baseline == reordered != reseeded
