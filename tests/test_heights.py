"""Ground elevation estimates on synthetic terrain."""

import math
import random
from collections import defaultdict
from datetime import datetime
from statistics import fmean

from tests.builders import START, make_dataframe, make_track
from tests.compare import assert_same_rows
from wayfold.models.heights import with_ground_heights

CUTOFF, LATER = "2023-04-01", datetime(2023, 4, 1)


def terrain_elevation(latitude: float, longitude: float) -> float:
    return 500 + 40 * math.sin(90 * latitude) * math.cos(70 * longitude)


def recordings(
    name: str, trip_count: int, start: datetime, error: float = 0
) -> list[tuple]:
    """Generate straight-line trips with a per-trip elevation bias and per-point noise."""
    rng, rows = random.Random(name), []
    for trip in range(trip_count):
        (y0, x0, y1, x1), bias = (rng.uniform(10, 10.04) for _ in range(4)), rng.gauss(
            error, 4
        )
        positions = [
            (y0 + (y1 - y0) * n / 40, x0 + (x1 - x0) * n / 40) for n in range(41)
        ]
        points = [
            (n, *position, terrain_elevation(*position) + rng.gauss(bias, 1))
            for n, position in enumerate(positions)
        ]
        rows += make_track(f"{name} {trip}", points, start=start)
    return rows


def test_ground_heights_beat_cell_mean_baseline_and_ignore_holdout_elevations(spark):
    train_rows = recordings("earlier", 300, START)
    distant_rows = make_track("far", [(0, -60, 100), (1, 0, 0, 5)], start=LATER)
    cell_elevations = defaultdict(list)
    for *_, latitude, longitude, elevation in train_rows:
        cell_elevations[latitude * 100 // 1, longitude * 100 // 1].append(elevation)

    result_df = with_ground_heights(
        make_dataframe(
            spark, train_rows + distant_rows + recordings("later", 20, LATER)
        ),
        CUTOFF,
    )
    predictions = [
        row[3:5] + row[6:]
        for row in result_df.collect()
        if row.trip.startswith("later")
    ]
    error = fmean(abs(height - terrain_elevation(y, x)) for y, x, height in predictions)
    assert error < 0.3 * fmean(
        abs(
            fmean(cell_elevations[y * 100 // 1, x * 100 // 1]) - terrain_elevation(y, x)
        )
        for y, x, _ in predictions
    )
    assert [
        400 < row.ground_m < 600 for row in result_df.filter("trip = 'far'").collect()
    ] == [True]

    perturbed_df = make_dataframe(
        spark,
        train_rows
        + train_rows[:99]
        + distant_rows
        + recordings("later", 20, LATER, error=300),
    )
    assert_same_rows(
        with_ground_heights(perturbed_df, CUTOFF).drop("elevation"),
        result_df.drop("elevation"),
    )


def test_ground_height_is_null_without_training_points(spark):
    result_df = with_ground_heights(
        make_dataframe(spark, make_track("only", [(0, 1, 2, 3)], start=LATER)), CUTOFF
    )
    assert_same_rows(result_df, [("only", 0, 0, 1.0, 2.0, 3.0, None)])
