"""Cluster trip origins into pick-up zones with spherical k-means, for all cities in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from wayfold.functions.geodesy import (
    MEAN_RADIUS_KM,
    sphere_vector,
    squared_chord,
    vector_position,
)
from wayfold.operators.sizing import broadcast_if_small, splittable
from wayfold.scratch import materialize

_AXES = ["x", "y", "z"]
_GRID_STEPS = 32
_RESTARTS = 8
_POSITION_TOLERANCE_KM2 = 1e-18


def demand_zones(
    origins: DataFrame, num_zones: int = 5, min_gain: float = 0.005
) -> DataFrame:
    """Cluster the origins in each ``city`` into ``num_zones`` zones and assign each ``trip`` to the nearest centre.

    A city with fewer distinct positions gets one zone per position. Centres are initialised on a coarse
    grid of each city's origins, whose size is independent of the trip count. Lloyd's algorithm then refines
    them over all origins until the relative reduction in a city's cost would fall below ``min_gain``.
    """
    vector = sphere_vector(col("latitude"), col("longitude"))
    origins = materialize(
        origins.select(
            "trip", "city", *(axis.alias(name) for axis, name in zip(vector, _AXES))
        )
    )
    centres = materialize(_initialise_centres(origins, num_zones))
    while True:
        unconverged = centres.where(~col("is_settled"))
        if unconverged.isEmpty():
            break
        updated_centres = _update_centres(
            _assign_nearest_centres(origins, unconverged), num_zones, min_gain
        )
        centres = materialize(centres.where("is_settled").unionByName(updated_centres))
    latitude, longitude = vector_position(*_vector_components(col("centre")))
    return _assign_nearest_centres(origins, centres).select(
        "trip",
        "city",
        "zone",
        latitude.alias("centre_latitude"),
        longitude.alias("centre_longitude"),
    )


def _vector_components(vector: Column) -> tuple[Column, ...]:
    return vector[0], vector[1], vector[2]


def _assign_nearest_centres(origins: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``zone`` and ``centre`` nearest to each origin, and the squared distance as its ``cost``."""
    costs = transform(
        "centres",
        lambda centre: squared_chord(
            tuple(map(col, _AXES)), _vector_components(centre)
        ),
    )
    return (
        origins.join(broadcast_if_small(centres), "city")
        .withColumn("costs", costs)
        .withColumn("cost", array_min("costs"))
        .withColumn("zone", array_position("costs", col("cost")) - 1)
        .withColumn("centre", get("centres", col("zone").cast("int")))
    )


def _update_centres(
    assignments: DataFrame, num_zones: int, min_gain: float
) -> DataFrame:
    """Run one Lloyd iteration, reseeding a missing or empty zone at the city's origin farthest from any centre."""
    norm = sqrt(sum(F.sum(axis) ** 2 for axis in _AXES))
    mean = when(
        norm > 0, array(*(F.sum(axis) * MEAN_RADIUS_KM / norm for axis in _AXES))
    )
    by_zone = assignments.groupBy("city", "centres", "centre").agg(
        count("*").alias("trips"),
        F.sum("cost").alias("cost"),
        coalesce(mean, "centre").alias("mean"),
        F.max(struct("cost", array(*_AXES).alias("vector"))).alias("worst"),
    )
    by_city = by_zone.groupBy("city", "centres").agg(
        F.sum("cost").alias("cost"),
        F.sum(
            col("trips")
            * squared_chord(
                _vector_components(col("mean")), _vector_components(col("centre"))
            )
        ).alias("gain"),
        sort_array(collect_list("mean")).alias("means"),
        sort_array(collect_list("centre")).alias("used"),
        F.max("worst").alias("worst"),
    )
    needs_reseed = (array_size("used") < num_zones) & (
        col("worst.cost") > _POSITION_TOLERANCE_KM2
    )
    can_improve = col("gain") > min_gain * col("cost") + _POSITION_TOLERANCE_KM2
    is_exact_fit = col("worst.cost") <= _POSITION_TOLERANCE_KM2
    centres = (
        when(needs_reseed, array_append("used", col("worst.vector")))
        .when(can_improve & ~is_exact_fit, col("means"))
        .otherwise(col("used"))
    )
    return by_city.select(
        "city",
        centres.alias("centres"),
        (is_exact_fit | ~(needs_reseed | can_improve)).alias("is_settled"),
    )


def _initialise_centres(origins: DataFrame, num_zones: int) -> DataFrame:
    extent = greatest(*(F.max(axis) - F.min(axis) for axis in _AXES), lit(1e-6))
    cell_sizes = origins.groupBy("city").agg((extent / _GRID_STEPS).alias("grid_km"))
    grid = (
        origins.join(splittable(cell_sizes), "city")
        .groupBy(
            "city",
            *(
                floor(col(axis) / col("grid_km")).alias(f"cube_{axis}")
                for axis in _AXES
            ),
        )
        .agg(count("*").alias("weight"), *(avg(axis).alias(axis) for axis in _AXES))
    )

    def initialise_city_centres(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([f"cube_{axis}" for axis in _AXES])
        rng = np.random.default_rng(1)
        vectors = cells[_AXES].to_numpy()
        weights = cells.weight.to_numpy(float)
        runs = (
            _weighted_k_means(vectors, weights, num_zones, rng)
            for _ in range(_RESTARTS)
        )
        _, best_centres = min(runs, key=lambda run: np.float32(run[0]))
        return pd.DataFrame(
            {
                "city": [cells.city.iloc[0]],
                "centres": [best_centres.tolist()],
                "is_settled": [False],
            }
        )

    schema = "city string, centres array<array<double>>, is_settled boolean"
    return grid.groupBy("city").applyInPandas(initialise_city_centres, schema)


def _weighted_k_means(
    vectors: np.ndarray, weights: np.ndarray, num_zones: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) and return the final cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < num_zones and sampling_weights.sum() > 0:
        seed_indices.append(
            rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(vectors[seed_indices]).min(
            axis=1
        )
    centres, previous_cost = vectors[seed_indices], np.inf
    while True:
        labels = squared_distances(centres).argmin(axis=1)
        sums = np.stack(
            [
                weights[labels == zone] @ vectors[labels == zone]
                for zone in np.unique(labels)
            ]
        )
        centres = MEAN_RADIUS_KM * sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cost = weights @ squared_distances(centres).min(axis=1)
        if cost >= previous_cost * (1 - 1e-6):
            return cost, centres
        previous_cost = cost
