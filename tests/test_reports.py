"""Tests for reports and output layers, using inputs small enough to verify by hand."""

from datetime import date

from tests.builders import at, make_place, make_track, write_tables
from tests.compare import assert_same_rows
from wayfold.queries import jobs, maps, reports

# A degree of longitude along the equator: 6378.137 km times pi / 180.
EQUATOR_KM_PER_DEGREE = 111.31949079327358
HOURS_PER_DAY = 24


def make_trip(name: str, hour: int, km: float) -> list[tuple]:
    """Build a one-hour trip along the equator from the test place, starting ``hour`` hours after midnight on 3 March."""
    return make_track(
        name,
        [(0, 0, 10), (3600, 0, 10 + km / EQUATOR_KM_PER_DEGREE)],
        start=at(3600 * (hour - 10)),
    )


def tables(folder, *trip_specs: tuple[int, float]) -> str:
    points = [
        point
        for index, (hour, km) in enumerate(trip_specs)
        for point in make_trip(f"t{index}", hour, km)
    ]
    return write_tables(
        folder, track_points=points, places=[make_place(1, 0.0, 10.0, city="Elm")]
    )


def test_peak_hours_rank_by_trip_count_then_earliest_hour(spark, tmp_path):
    folder = tables(
        tmp_path,
        (17, 10),
        (17, 20),
        (8, 12),
        (8, 30),
        (3, 16),
        (5, 14),
        (9, 40),
        (22, 80),
    )
    assert_same_rows(
        reports.peak_hour_slowdown(spark, folder),
        [("Elm", "3,5,8,17", 6, 2, 15.0, 60.0, 0.25)],
    )


def test_speed_outliers_exceed_three_deviations_from_hourly_median(spark, tmp_path):
    morning = [(8, km) for km in (2, 28, 30, 34, 38, 90)]
    night = [(23, km) for km in (50, 50, 50, 52.5, 54)]
    expected = [
        ("t0", 8, 2.0, 32.0, 5.0),
        ("t5", 8, 90.0, 32.0, 5.0),
        ("t10", 23, 54.0, 50.0, 1.0),
    ]
    assert_same_rows(
        reports.speed_outlier_trips(spark, tables(tmp_path, *morning, *night)), expected
    )


def test_daily_trend_includes_days_without_trips(spark, tmp_path):
    folder = tables(
        tmp_path, (0, 1), (23, 2), (2 * HOURS_PER_DAY, 4), (7 * HOURS_PER_DAY + 5, 8)
    )
    days = [
        (2, 3.0, 2 / 1),
        (0, 0.0, 2 / 2),
        (1, 4.0, 3 / 3),
        *((0, 0.0, 3 / n) for n in range(4, 8)),
        (1, 8.0, 2 / 7),
    ]
    expected = [
        ("Elm", date(2023, 3, 3 + n), *day, -1 if n == 7 else None)
        for n, day in enumerate(days)
    ]
    assert_same_rows(reports.daily_demand_trend(spark, folder), expected)


def test_area_traffic_handles_concave_polygon(spark, tmp_path):
    def make_ring(*vertices: tuple[float, float]) -> list[dict]:
        return [{"latitude": y, "longitude": x} for y, x in vertices]

    concave_ring = make_ring(
        (0, 0), (0, 3), (3, 3), (3, 2), (1, 2), (1, 1), (3, 1), (3, 0)
    )
    areas = [
        (1, "city", "U", concave_ring),
        (2, "zone", "gap", make_ring((1, 1), (1, 2), (4, 1.5))),
        (3, "zone", None, []),
    ]
    crossing_track = make_track(
        "across", [(0, 2, 0.5), (1, 2, 1.5), (2, 2, 2.5), (3, 2, 3.5)]
    )
    points = crossing_track * 2 + make_track("inwards", [(0, 2, 1.5), (1, 0.5, 1.5)])
    expected = [
        (1, "city", "U", 3, 2, 1, 1),
        (2, "zone", "gap", 2, 2, 1, 0),
        (3, "zone", None, 0, 0, 0, 0),
    ]
    assert_same_rows(
        maps.area_traffic(
            spark, write_tables(tmp_path, track_points=points, boundaries=areas)
        ),
        expected,
    )


def test_spike_removal_writes_cleaned_and_removed_layers(spark, tmp_path):
    longitudes = (10, 10.001, 0, 10.5, 0, 10.002, 11)
    reasons = (None, None, "zero_position", "spike", "zero_position", None, None)
    points = make_track(
        "jumpy", [(n, 0, longitude) for n, longitude in enumerate(longitudes)]
    )
    report_df = jobs.remove_position_spikes(
        spark, write_tables(tmp_path, track_points=points * 2), f"{tmp_path}/out"
    )
    assert_same_rows(
        report_df,
        [("jumpy", 2, 1, 4, 42.002 * EQUATOR_KM_PER_DEGREE, EQUATOR_KM_PER_DEGREE)],
    )
    for layer, is_removed in (("cleaned", False), ("removed", True)):
        expected = [
            (*point, reason)
            for point, reason in zip(points, reasons)
            if bool(reason) == is_removed
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/run-1/layer={layer}"), expected
        )
