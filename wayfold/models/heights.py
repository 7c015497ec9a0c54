"""Fit a terrain height map to phone-recorded elevations.

The map is a sum of planes, one per cell of successively finer grids. Each plane is fitted to the residuals of
the coarser grids, with ridge regularisation shrinking it towards zero where data is sparse. A phone's elevation
has a constant bias within a trip, so the map is refitted after subtracting each trip's offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from wayfold.analytics.quality import drop_invalid_positions
from wayfold.functions import clock
from wayfold.functions.grid import CELL_COLUMNS, cell_columns
from wayfold.operators.reducers import Measure, first_known
from wayfold.operators.sizing import broadcast_if_small, splittable
from wayfold.operators.trips import reduce_trips
from wayfold.scratch import materialize, materialize_to_parquet

_SAMPLES_PER_DEGREE = 1024
# Ridge penalties, expressed as the number of pseudo-observations of zero height and zero slope.
_HEIGHT_RIDGE, _SLOPE_RIDGE = 1.0, 0.1


@dataclass(frozen=True)
class HeightMap:
    """The global ``mean`` height and a table of plane coefficients for each grid resolution (cells per degree)."""

    mean: float | None
    planes: dict[int, DataFrame]

    def with_ground(self, df: DataFrame) -> DataFrame:
        """Add ``ground_m``, the estimated height at each position. It is null only if there was no training data."""
        df = df.withColumn("ground_m", lit(self.mean).cast("double"))
        for cells_per_degree, planes in self.planes.items():
            df = _apply_planes(df, planes, cells_per_degree)
        return df


def with_ground_heights(points: DataFrame, cutoff: str) -> DataFrame:
    """Drop invalid positions and add ``ground_m`` from a map fitted to the trips that started before ``cutoff``."""
    valid_points = materialize_to_parquet(
        drop_invalid_positions(points.drop("time")), "true-positions"
    )
    start_times = reduce_trips(
        points, {"start_time": Measure(first_known, col("time"))}
    )
    training_trips = splittable(
        start_times.filter(col("start_time") < clock.timestamp_literal(cutoff))
    )
    return fit_height_map(
        valid_points.join(training_trips, "trip", "left_semi")
    ).with_ground(valid_points)


def fit_height_map(
    points: DataFrame, resolutions: Sequence[int] = (1, 32, 128)
) -> HeightMap:
    """Fit a map to the non-null elevations of deduplicated ``points``, with ``resolutions`` in cells per degree.

    Each trip is downsampled to about one sample per 100 metres, regardless of dwell time or sampling rate.
    """
    binned_points = points.filter(col("elevation").isNotNull()).withColumns(
        cell_columns(_SAMPLES_PER_DEGREE)
    )
    means = (avg(name).alias(name) for name in ("latitude", "longitude", "elevation"))
    samples = materialize(
        binned_points.groupBy("trip", *CELL_COLUMNS).agg(*means).drop(*CELL_COLUMNS)
    )

    estimates_by_trip = _fit(samples, resolutions).with_ground(samples).groupBy("trip")
    offsets = estimates_by_trip.agg(
        (F.sum(col("elevation") - col("ground_m")) / (count("*") + 1)).alias("offset")
    )
    debiased = samples.join(splittable(offsets), "trip").withColumn(
        "elevation", col("elevation") - col("offset")
    )
    return _fit(materialize(debiased), resolutions)


def _fit(samples: DataFrame, resolutions: Sequence[int]) -> HeightMap:
    height_map = HeightMap(samples.agg(avg("elevation")).first()[0], {})
    for cells_per_degree in resolutions:
        planes = broadcast_if_small(
            materialize(_fit_planes(height_map.with_ground(samples), cells_per_degree))
        )
        height_map = HeightMap(
            height_map.mean, height_map.planes | {cells_per_degree: planes}
        )
    return height_map


def _offset_from_cell_centre(cells_per_degree: int) -> tuple[Column, Column]:
    north, east = (
        col(name) * cells_per_degree - col(cell) - 0.5
        for name, cell in zip(("latitude", "longitude"), CELL_COLUMNS)
    )
    return north, east


def _fit_planes(samples: DataFrame, cells_per_degree: int) -> DataFrame:
    """Fit a ridge regression per cell, predicting the elevation residual from the position within the cell."""
    (y, x), residual = _offset_from_cell_centre(cells_per_degree), col(
        "elevation"
    ) - col("ground_m")
    effective_count = count("*") + _HEIGHT_RIDGE

    def comoment(a: Column, b: Column) -> Column:
        return F.sum(a * b) - F.sum(a) * F.sum(b) / effective_count

    yy = comoment(y, y) + _SLOPE_RIDGE
    xx = comoment(x, x) + _SLOPE_RIDGE
    xy = comoment(x, y)
    north_slope = (xx * comoment(y, residual) - xy * comoment(x, residual)) / (
        xx * yy - xy * xy
    )
    east_slope = (yy * comoment(x, residual) - xy * comoment(y, residual)) / (
        xx * yy - xy * xy
    )
    intercept = (
        F.sum(residual) - north_slope * F.sum(y) - east_slope * F.sum(x)
    ) / effective_count
    by_cell = samples.withColumns(cell_columns(cells_per_degree)).groupBy(*CELL_COLUMNS)
    return by_cell.agg(
        intercept.alias("_height"),
        north_slope.alias("_north"),
        east_slope.alias("_east"),
    )


def _apply_planes(df: DataFrame, planes: DataFrame, cells_per_degree: int) -> DataFrame:
    y, x = _offset_from_cell_centre(cells_per_degree)
    correction = coalesce(
        col("_height") + col("_north") * y + col("_east") * x, lit(0.0)
    )
    joined = df.withColumns(cell_columns(cells_per_degree)).join(
        planes, list(CELL_COLUMNS), "left"
    )
    return joined.withColumn("ground_m", col("ground_m") + correction).select(
        *df.columns
    )
