"""Street inference must recover the road network used to simulate noisy trips."""

import cmath
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_dataframe, make_track
from tests.compare import assert_same_rows
from wayfold.functions.geodesy import KM_PER_DEGREE
from wayfold.models import centre_lines, streets
from wayfold.operators.trips import with_leg_metrics
from wayfold.queries import models
from wayfold.queries.inputs import track_points
from wayfold.scratch import materialize

# A 2x2 road grid as (start, end, trip count, km/h). Endpoints are complex numbers: km east + km north * 1j.
ROADS = [
    (0.6j, 1.8 + 0.6j, 40, 50),
    (1.2j, 1.8 + 1.2j, 12, 30),
    (0.6, 0.6 + 1.8j, 6, 15),
    (1.2, 1.2 + 1.8j, 4, 5),
]
ROTATION = cmath.rect(1, 0.35)
CENTRE = 0.9 + 0.9j


def simulate_trips(roads, legs: int) -> list[tuple]:
    rng, rows = random.Random(1), []
    for road_index, (start, end, trip_count, kmh) in enumerate(roads):
        for trip in range(trip_count):
            fixes = []
            for n in range(legs + 1):
                noise = complex(rng.gauss(0, 0.004), rng.gauss(0, 0.004))
                position = (
                    (start + (end - start) * n / legs + noise - CENTRE)
                    * ROTATION
                    / KM_PER_DEGREE
                )
                fixes.append(
                    (
                        abs(end - start) * n / legs / kmh * 3600,
                        position.imag,
                        position.real,
                    )
                )
            rows += make_track(f"{legs}-{road_index}-{trip}", fixes)
    return rows


@pytest.fixture(scope="module")
def points(spark):
    single_trip_road = (2.2, 3 + 1j, 1, 20)
    return make_dataframe(spark, simulate_trips([*ROADS, single_trip_road], legs=30))


def to_road_coordinates(latitude: float, longitude: float) -> complex:
    return complex(longitude, latitude) * KM_PER_DEGREE / ROTATION + CENTRE


def test_infers_each_street_between_junctions_with_traffic_metrics(points):
    inferred_streets = (
        streets.street_traffic(points).dropna(subset="street_id").collect()
    )
    assert len(inferred_streets) == 3 * len(ROADS)
    node_degrees = Counter(
        node
        for street in inferred_streets
        for node in (street.from_node, street.to_node)
    )
    assert sorted(node_degrees.values()) == [1] * 8 + [4] * 4
    for start, end, trip_count, kmh in ROADS:
        for section in range(3):
            endpoints = [
                start + (end - start) * boundary / 3
                for boundary in (section, section + 1)
            ]
            (street,) = [
                street
                for street in inferred_streets
                if all(
                    min(
                        abs(to_road_coordinates(*street[2:4]) - endpoint),
                        abs(to_road_coordinates(*street[5:7]) - endpoint),
                    )
                    < 0.15
                    for endpoint in endpoints
                )
            ]
            assert street.trips == trip_count
            assert street.speed == pytest.approx(kmh, rel=0.05)
            assert street.length_km == pytest.approx(0.55, abs=0.13)


def test_trips_sampled_every_450_metres_count_towards_demand_and_speed(spark, points):
    start, end, trip_count, kmh = ROADS[0]
    car_trips = (start, end, trip_count, 100)
    implausible_trips = (start, end, 3, 900)
    traffic_df = streets.street_traffic(
        points.union(
            make_dataframe(
                spark, simulate_trips([car_trips, implausible_trips], legs=4)
            )
        )
    ).dropna(subset="street_id")
    speeds = [
        street.speed
        for street in traffic_df.collect()
        if street.trips == 2 * trip_count
    ]
    assert speeds == pytest.approx([2 / (1 / kmh + 1 / 100)] * 3, rel=0.05)


def test_streets_are_detected_despite_noise_in_every_cell():
    cell_y, cell_x = (axis.ravel() for axis in np.mgrid[-40:140, -40:140])
    on_street = (cell_y == 50) | (cell_x == 50)
    trip_counts = np.random.default_rng(1).poisson(np.where(on_street, 2000, 40))
    cells = pd.DataFrame(
        {
            "cell_y": cell_y,
            "cell_x": cell_x,
            "trips": trip_counts,
            "tile_y": 0,
            "tile_x": 0,
        }
    )
    lines = centre_lines.trace_tile(cells, 100, streets.CELLS_PER_DEGREE).dropna(
        subset="kind"
    )
    assert len(lines) >= 195 and ((lines.cell_y == 50) | (lines.cell_x == 50)).all()


def test_street_network_is_independent_of_tile_size(points):
    visits_df = materialize(streets.cell_visits(points))
    baseline = streets.learn_streets(visits_df)
    tiled = streets.learn_streets(visits_df, tile_cells=25)
    assert_same_rows(tiled.streets, baseline.streets)
    assert_same_rows(tiled.cells, baseline.cells)


def test_most_sample_distance_is_matched_to_streets(spark, data_dir):
    inferred_streets = models.infer_street_network(spark, data_dir).collect()
    legs = (
        with_leg_metrics(track_points(spark, data_dir), "segment")
        .select("leg_km", "leg_seconds")
        .collect()
    )
    plausible_km = sum(
        km
        for km, seconds in legs
        if km <= (seconds / 18 if 0 < (seconds or 0) <= 300 else 1)
    )
    assert sum(street.travelled_km for street in inferred_streets) == pytest.approx(
        plausible_km
    )
    assert (
        sum(street.travelled_km for street in inferred_streets if street.street_id)
        > 0.6 * plausible_km
    )
    assert len({street.street_id for street in inferred_streets}) == len(
        inferred_streets
    )
