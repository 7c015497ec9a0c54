"""Model evaluation on holdout trips, including checks for target leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median, mode

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.brute_force import great_circle_km, wrap_longitude
from tests.builders import make_dataframe, make_place, read_table_rows, make_track
from tests.compare import assert_same_rows, run_reference_sql
from wayfold.models import demand_forecast, detours, duration, zones
from wayfold.models.examples import MODES
from wayfold.operators.places import PlaceIndex
from wayfold.operators.trips import trip_ends, trip_metrics
from wayfold.queries import models
from wayfold.sources.tables import read_table

CUTOFF = datetime(2023, 4, 1)


def test_duration_model_beats_median_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    trips = [
        trip
        for trip in run_reference_sql(data_dir, "trip_metrics")
        if 1 <= (trip["elapsed_time"] or 0) <= 180 and 0.1 <= trip["distance"] <= 100
    ]
    train_median = median(
        trip["elapsed_time"] for trip in trips if trip["start_time"] < CUTOFF
    )
    predictions = models.predict_trip_duration(spark, data_dir).collect()
    holdout = [
        (trip["trip"], trip["elapsed_time"])
        for trip in trips
        if trip["start_time"] >= CUTOFF
    ]
    assert_same_rows([row[:2] for row in predictions], holdout)
    mae = fmean(abs(row.predicted_minutes - row.elapsed_time) for row in predictions)
    assert mae <= 0.7 * fmean(
        abs(train_median - row.elapsed_time) for row in predictions
    )

    masked_target = when(
        col("trip").isin([row.trip for row in predictions]), 99
    ).otherwise(col("elapsed_time"))
    masked_df = trip_metrics(read_table(spark, data_dir, "track_points")).withColumn(
        "elapsed_time", masked_target
    )
    labels_df = read_table(spark, data_dir, "trip_labels")
    model_path = str(tmp_path / "model")
    masked_predictions_df = duration.predict_durations(
        masked_df.drop("end_time", "average_speed"), labels_df, "2023-04-01", model_path
    )
    assert_same_rows(
        masked_predictions_df.drop("elapsed_time"),
        [(row.trip, row.predicted_minutes) for row in predictions],
    )


def test_travel_mode_classifier_beats_majority_class_baseline(spark, data_dir):
    activities = {
        trip: (activity or "").strip(" ").lower()
        for trip, activity in read_table_rows(data_dir, "trip_labels")
    }
    labels = {trip: label for trip, label in activities.items() if label in MODES}
    start_times = {
        row["trip"]: row["start_time"]
        for row in run_reference_sql(data_dir, "trip_ends")
    }
    train_trips = {
        trip
        for trip, start in start_times.items()
        if trip in labels and start and start < CUTOFF
    }

    predictions = models.classify_travel_mode(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(trip, labels.get(trip)) for trip in start_times.keys() - train_trips],
    )
    assert {row.predicted_mode for row in predictions} == set(MODES)
    majority_class = mode(labels[trip] for trip in train_trips)
    labelled_rows = [row for row in predictions if row.label]
    accuracy = fmean(row.predicted_mode == row.label for row in labelled_rows)
    assert accuracy >= fmean(row.label == majority_class for row in labelled_rows) + 0.3


def test_models_handle_small_edge_case_dataset(spark, awkward_dir):
    (prediction,) = models.predict_trip_duration(spark, awkward_dir).collect()
    assert (
        prediction.trip == "next month" and 0 < prediction.predicted_minutes < math.inf
    )
    modes = {
        row.trip: row.predicted_mode
        for row in models.classify_travel_mode(spark, awkward_dir).collect()
    }
    assert {"", "lone", "untimed"} <= modes.keys() and set(modes.values()) <= {
        "walk",
        "car",
    }
    assert [
        row.position
        for row in sorted(models.predict_destination(spark, awkward_dir).collect())
    ] == [1, 2, 3]
    assert all(
        0 <= row.forecast < math.inf
        for row in models.forecast_hourly_demand(spark, awkward_dir).collect()
    )
    assert all(
        0 <= row.score < math.inf
        for row in models.unusual_routes(spark, awkward_dir).collect()
    )
    unmatched, *streets = (
        models.infer_street_network(spark, awkward_dir).orderBy("street_id").collect()
    )
    assert unmatched.street_id is None and all(row.length_km > 0 for row in streets)


def test_destination_model_beats_top_three_popularity_baseline(spark, data_dir):
    train_counts, holdout = Counter(), {}
    for trip, points in brute_force.group_by_trip(
        read_table_rows(data_dir, "track_points")
    ).items():
        if start := next((point.time for point in points if point.time), None):
            if start < CUTOFF:
                train_counts[points[-1].cell(50)] += 1
            else:
                holdout[trip] = points[-1].cell(50)
    predictions = defaultdict(dict)
    for trip, rank, *cell in models.predict_destination(spark, data_dir).collect():
        predictions[trip][tuple(cell)] = rank
    assert predictions.keys() == holdout.keys()
    assert all(
        sorted(cells.values()) == [1, 2, 3] and cells.keys() <= train_counts.keys()
        for cells in predictions.values()
    )
    top_destinations = dict(train_counts.most_common(3))
    hit_rate = fmean(cell in predictions[trip] for trip, cell in holdout.items())
    assert (
        hit_rate >= fmean(cell in top_destinations for cell in holdout.values()) + 0.2
    )


def test_forecast_learns_rush_hours_without_lookahead(spark):
    rng = random.Random(1)
    forecast_start = datetime(2023, 4, 24)
    hours = [
        forecast_start + timedelta(hours=offset) for offset in range(-8 * 168, 168)
    ]

    def demand_rate(hour: datetime) -> float:
        return 4 if hour.weekday() < 5 and hour.hour in (7, 17) else 0.2

    start_times = [
        hour
        for hour in hours
        for _ in range(20)
        if rng.random() < demand_rate(hour) / 20
    ]
    place_index = PlaceIndex(
        make_dataframe(spark, [make_place(1, 1.0, 1.0, city="Elm")], "places")
    )

    def run_forecast(times: list[datetime]):
        points_df = make_dataframe(
            spark,
            [
                row
                for n, time in enumerate(times)
                for row in make_track(str(n), [(60, 1, 1)], start=time)
            ],
        )
        return sorted(
            demand_forecast.forecast_hourly_demand(
                trip_ends(points_df), place_index, "2023-04-24"
            ).collect()
        )

    forecasts = run_forecast(start_times)
    assert [(row.hour_start, row.trips) for row in forecasts] == [
        (hour, start_times.count(hour)) for hour in hours[-168:]
    ]
    mean_baseline = sum(
        forecast_start - timedelta(days=28) <= start < forecast_start
        for start in start_times
    ) / (28 * 24)
    assert sum((row.forecast - row.trips) ** 2 for row in forecasts) <= 0.6 * sum(
        (mean_baseline - row.trips) ** 2 for row in forecasts
    )
    history_only_forecasts = run_forecast(
        [start for start in start_times if start < forecast_start]
    )
    assert [row.forecast for row in history_only_forecasts] == [
        row.forecast for row in forecasts
    ]


def spherical_mean(positions) -> tuple[float, float]:
    latitudes, longitudes = np.radians(positions).T
    x = (np.cos(latitudes) * np.cos(longitudes)).sum()
    y = (np.cos(latitudes) * np.sin(longitudes)).sum()
    return math.degrees(
        math.atan2(np.sin(latitudes).sum(), math.hypot(x, y))
    ), math.degrees(math.atan2(y, x))


def cost(positions, centroid) -> float:
    return sum(great_circle_km(position, centroid) ** 2 for position in positions)


def assert_good_zones(result_df, origins: list[tuple]) -> None:
    positions = {trip: tuple(position) for trip, _, *position in origins}
    rows = result_df.collect()
    assert_same_rows([row[:2] for row in rows], [origin[:2] for origin in origins])
    clusters_by_city = defaultdict(lambda: defaultdict(list))
    for trip, city, zone, *centroid in rows:
        clusters_by_city[city][zone, tuple(centroid)].append(positions[trip])
    for clusters in clusters_by_city.values():
        city_positions = sum(clusters.values(), [])
        assert sorted(zone for zone, _ in clusters) == list(
            range(min(5, len(set(city_positions))))
        )
        total_cost = sum(
            cost(cluster, centroid) for (_, centroid), cluster in clusters.items()
        )
        assert total_cost == pytest.approx(
            sum(
                min(cost([position], centroid) for _, centroid in clusters)
                for position in city_positions
            )
        )
        assert (
            sum(cost(cluster, spherical_mean(cluster)) for cluster in clusters.values())
            >= 0.99 * total_cost - 1e-12
        )
        assert (
            total_cost
            <= cost(city_positions, spherical_mean(city_positions)) / 2 + 1e-12
        )


def test_zone_clustering_on_sample_data(spark, data_dir):
    origin_rows = run_reference_sql(data_dir, "origins")
    origins = [
        (row["trip"], row["city"], row["latitude"], row["longitude"])
        for row in origin_rows
    ]
    assert_good_zones(
        models.cluster_demand_zones(spark, data_dir),
        [row for row in origins if row[1] is not None],
    )


def test_zone_clustering_on_edge_case_cities(spark, as_if_large):
    rng = random.Random(1)
    positions_by_city = {
        "one rank": [(5.0, 5.0)] * 40,
        "three ranks": [(5.0, 5.0), (5.0, 5.0000001), (5.1, 5.0)] * 9,
        "dateline": [
            (rng.gauss(-16, 0.01), wrap_longitude(rng.gauss(180, 0.01)))
            for _ in range(200)
        ],
        "namesakes": [(60.0, 100.0)]
        + [(rng.gauss(1, 0.01), rng.gauss(1, 0.01)) for _ in range(60)],
    }
    origins = [
        (f"{city} {n}", city, *position)
        for city, positions in positions_by_city.items()
        for n, position in enumerate(positions)
    ]
    origins_df = make_dataframe(
        spark, origins, "trip string, city string, latitude double, longitude double"
    )
    assert_good_zones(zones.demand_zones(origins_df), origins)


def test_flags_injected_route_anomalies_but_not_gps_errors(spark):
    rng = random.Random(1)

    def make_commute(
        trip: str, lat_offset: float = 0.0, duration_factor: float = 1.0
    ) -> list[tuple]:
        duration_factor *= rng.uniform(0.8, 1.2)
        latitudes = [
            10.0025 + lat_offset * min(n, 30 - n, 4) / 4 + rng.gauss(0, 3e-5)
            for n in range(31)
        ]
        return make_track(
            trip,
            [
                (25 * n * duration_factor, latitude, 20.001 + n * 0.002)
                for n, latitude in enumerate(latitudes)
            ],
        )

    rows = [row for n in range(30) for row in make_commute(f"usual {n}")]
    rows += make_commute("side street", lat_offset=0.005) + make_commute(
        "crawl", duration_factor=20
    )
    rows += [
        (*row[:4], 10.5, *row[5:]) if row[2] == 9 else row
        for row in make_commute("gps spike")
    ]
    backtracking_steps = [*range(26), *range(24, 0, -1), *range(31)]
    rows += make_track(
        "forgot the keys",
        [
            (25 * n, 10.0025, 20.001 + k * 0.002)
            for n, k in enumerate(backtracking_steps)
        ],
    )
    places = [
        make_place(n, 10.0025, longitude, city="Elm", suburb=str(n))
        for n, longitude in enumerate([20.001, 20.061])
    ]

    scored = detours.score_route_anomalies(
        make_dataframe(spark, rows), PlaceIndex(make_dataframe(spark, places, "places"))
    ).collect()
    assert len(scored) == 34 and {(row.peer_level, row.peers) for row in scored} == {
        ("suburbs", 33)
    }
    flagged = {row.trip: row.reason for row in scored if row.is_unusual}
    assert flagged == {
        "side street": "off_route",
        "crawl": "speed",
        "forgot the keys": "detour",
    }
