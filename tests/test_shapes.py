"""Tests for track smoothing and simplification against sequential reference implementations."""

import math
import random
from itertools import pairwise

from tests import awkward
from tests.brute_force import group_by_segment, wrap_longitude
from tests.builders import make_dataframe, read_table_rows, make_track
from tests.compare import assert_same_rows, collect_rows
from wayfold.operators.simplify import simplify_tracks
from wayfold.operators.smoothing import smooth_tracks
from wayfold.queries import tracks


def expected_smoothed_rows(rows) -> list[tuple]:
    result = []
    for points in group_by_segment(rows, timed=True).values():
        latitude = points[0].latitude
        longitude = points[0].longitude
        variance = 25.0
        result.append((*points[0][:3], latitude, longitude, variance))
        for previous, point in pairwise(points):
            predicted_variance = variance + 9 * max(
                (point.time - previous.time).total_seconds(), 0
            )
            gain = predicted_variance / (predicted_variance + 25)
            latitude += gain * (point.latitude - latitude)
            longitude = wrap_longitude(
                longitude + gain * wrap_longitude(point.longitude - longitude)
            )
            variance = (1 - gain) * predicted_variance
            result.append((*point[:3], latitude, longitude, variance))
    return result


def test_smoothing_matches_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        tracks.smooth_tracks(spark, data_dir),
        expected_smoothed_rows(read_table_rows(data_dir, "track_points")),
    )


def test_smoothing_propagates_state_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    constant_time_track = make_track(
        "frozen",
        [(0, rng.gauss(5, 1), wrap_longitude(rng.gauss(180, 1))) for _ in range(150)],
    )
    positions = [
        (0, 0) if n % 4 == 0 else (-16, wrap_longitude(179.9 + n / 50))
        for n in range(22)
    ]
    dropout_track = make_track(
        "lost fixes", [(n, *position) for n, position in enumerate(positions)]
    )
    rows = awkward.track_points() + constant_time_track + dropout_track
    assert_same_rows(
        smooth_tracks(make_dataframe(spark, rows)), expected_smoothed_rows(rows)
    )


def test_smoothing_handles_full_longitude_range(spark):
    rng = random.Random(2)
    rows = [
        point
        for interval in (0, 0.2, 60)
        for point in make_track(
            f"every {interval} s",
            [(n * interval, 0, rng.uniform(-180, 180)) for n in range(2000)],
        )
    ]
    assert_same_rows(
        smooth_tracks(make_dataframe(spark, rows)), expected_smoothed_rows(rows)
    )


def project_to_plane(points) -> list[tuple[float, float]]:
    origin = points[0]
    scale = math.cos(math.radians(origin.latitude))
    offsets = [
        (
            wrap_longitude(point.longitude - origin.longitude),
            point.latitude - origin.latitude,
        )
        for point in points
    ]
    return [(111195 * scale * east, 111195 * north) for east, north in offsets]


def distance_to_segment_metres(point, start, end) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    fraction = max(0, min(1, fraction))
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def douglas_peucker_size(line) -> int:
    if len(line) < 3:
        return len(line)
    farthest = max(
        range(1, len(line) - 1),
        key=lambda index: distance_to_segment_metres(line[index], line[0], line[-1]),
    )
    if distance_to_segment_metres(line[farthest], line[0], line[-1]) <= 10:
        return 2
    return (
        douglas_peucker_size(line[: farthest + 1])
        + douglas_peucker_size(line[farthest:])
        - 1
    )


def assert_preserves_shape(simplified_rows: list[tuple], rows) -> None:
    remaining = set(simplified_rows)
    assert len(remaining) == len(simplified_rows)
    for points in group_by_segment(rows).values():
        keys, line = [
            (*point[:3], point.latitude, point.longitude) for point in points
        ], project_to_plane(points)
        retained_indices = [index for index, key in enumerate(keys) if key in remaining]
        remaining -= set(keys)
        assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
        for start, end in pairwise(retained_indices):
            assert all(
                distance_to_segment_metres(vertex, line[start], line[end]) <= 10 + 1e-6
                for vertex in line[start:end]
            )
    assert not remaining


def test_simplified_sample_is_as_compact_as_douglas_peucker(spark, data_dir):
    rows = read_table_rows(data_dir, "track_points")
    simplified_rows = collect_rows(tracks.simplify_tracks(spark, data_dir))
    assert_preserves_shape(simplified_rows, rows)
    assert len(simplified_rows) <= 1.001 * sum(
        douglas_peucker_size(project_to_plane(points))
        for points in group_by_segment(rows).values()
    )


def test_simplification_uses_first_block_projection_for_all_blocks(spark, as_if_large):
    # This zigzag is 17 m wide when projected from the equator, but under 3 m at its actual latitude.
    northbound_track = make_track(
        "north", [(0, 0, 0)] + [(n, 80 + n / 1000, n % 2 * 0.00015) for n in range(15)]
    )
    rows = awkward.track_points() + northbound_track
    simplified_rows = collect_rows(
        simplify_tracks(make_dataframe(spark, rows), task_steps=4)
    )
    assert_preserves_shape(simplified_rows, rows)
    assert len(simplified_rows) <= 1.05 * sum(
        douglas_peucker_size(project_to_plane(points))
        for points in group_by_segment(rows).values()
    )


def test_long_segments_simplify_to_endpoints_and_corners(spark):
    straight_track = make_track(
        "straight", [(n, n / 1e5, n / 1e5) for n in range(100_000)]
    )
    bent_track = make_track(
        "bent",
        [(n, min(n, 70_000) / 1e5, max(n, 70_000) / 1e5) for n in range(100_000)],
    )
    simplified_df = simplify_tracks(
        make_dataframe(spark, straight_track + bent_track)
    ).select("trip", "step")
    assert_same_rows(
        simplified_df,
        [
            ("straight", 0),
            ("straight", 99_999),
            ("bent", 0),
            ("bent", 70_000),
            ("bent", 99_999),
        ],
    )
