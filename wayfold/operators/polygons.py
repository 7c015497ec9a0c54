"""Point-in-polygon spatial join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zip_with,
)

from wayfold.functions.grid import CELL_COLUMNS, cell_columns
from wayfold.functions.numbers import is_finite
from wayfold.operators.frames import with_costly_column
from wayfold.operators.sizing import broadcast_if_small
from wayfold.scratch import materialize

# Grid resolutions in cells per degree, finest first. Each polygon uses the finest within _MAX_CELLS_ACROSS.
_GRIDS = [256.0, 64.0, 16.0, 4.0, 1.0, 0.125]
_MAX_CELLS_ACROSS = 64


def _rasterize_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every ``area_id`` whose ``ring`` contains its position.

    Containment uses the even-odd rule in the longitude/latitude plane. Rings with fewer than three
    vertices or an invalid coordinate match nothing. Polygons are rasterized to a grid, so a point is
    only compared with areas that overlap its cell, and only boundary cells require an edge test.
    """
    area_cells = materialize(_pieces(areas))
    resolutions = area_cells.agg(collect_set("grid")).first()[0] or _GRIDS[:1]
    return (
        df.withColumn("grid", explode(lit(resolutions)))
        .withColumns(cell_columns(col("grid")))
        .join(broadcast_if_small(area_cells), ["grid", *CELL_COLUMNS])
        .filter(col("edges").isNull() | _is_inside(col("latitude"), col("longitude")))
        .select(*df.columns, "area_id")
    )


def _is_inside(y: Column, x: Column) -> Column:
    """Return whether a ray cast east from the point crosses an odd number of ``edges``."""

    def intersects_ray(edge: Column) -> Column:
        crossing_x = edge.x1 + (edge.x2 - edge.x1) * (y - edge.y1) / (edge.y2 - edge.y1)
        return when((edge.y1 > y) != (edge.y2 > y), x < crossing_x).otherwise(False)

    return array_size(F.filter("edges", intersects_ray)) % 2 == 1


def _pieces(areas: DataFrame) -> DataFrame:
    """Return the grid cells covering each area, with ``edges`` set for boundary cells and null for interior cells."""
    ring, edge = col("ring"), col("edge")
    is_valid = (array_size(ring) >= 3) & forall(
        ring, lambda v: is_finite(v.latitude) & is_finite(v.longitude)
    )
    extent = greatest(
        *(array_max(axis) - array_min(axis) for axis in (ring.latitude, ring.longitude))
    )
    resolutions = F.filter(
        lit(_GRIDS), lambda resolution: extent * resolution <= _MAX_CELLS_ACROSS
    )
    edges = zip_with(
        ring,
        concat(F.slice(ring, 2, array_size(ring)), F.slice(ring, 1, 1)),
        lambda a, b: struct(
            a.latitude.alias("y1"),
            a.longitude.alias("x1"),
            b.latitude.alias("y2"),
            b.longitude.alias("x2"),
        ),
    )

    def explode_cells(low: Column, high: Column, limit: int) -> Column:
        bounds = (
            floor(least(greatest(x, lit(-limit)), lit(limit)) * col("grid"))
            for x in (low, high)
        )
        return explode(sequence(*bounds))

    def is_candidate_edge(e: Column) -> Column:
        return greatest(e.x1, e.x2) * col("grid") >= col("cell_x")

    is_boundary_cell = exists(
        "edges", lambda e: least(e.x1, e.x2) * col("grid") <= col("cell_x") + 1
    )
    cell_centre = [(col(name) + 0.5) / col("grid") for name in CELL_COLUMNS]
    return (
        areas.filter(is_valid)
        .select(
            "area_id",
            coalesce(get(resolutions, 0), lit(_GRIDS[-1])).alias("grid"),
            edges.alias("edges"),
        )
        .select("area_id", "grid", explode("edges").alias("edge"))
        .withColumn(
            "cell_y",
            explode_cells(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2), 90),
        )
        .groupBy("area_id", "grid", "cell_y")
        .agg(
            collect_list(edge).alias("edges"),
            F.min(least(edge.x1, edge.x2)).alias("west"),
            F.max(greatest(edge.x1, edge.x2)).alias("east"),
        )
        .withColumn("cell_x", explode_cells(col("west"), col("east"), 180))
        .transform(with_costly_column, "edges", F.filter("edges", is_candidate_edge))
        .filter(is_boundary_cell | _is_inside(*cell_centre))
        .select(
            "area_id",
            "grid",
            *CELL_COLUMNS,
            when(is_boundary_cell, col("edges")).alias("edges")
        )
    )
