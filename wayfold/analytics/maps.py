"""Spatial traffic analytics: grid density, traffic per polygon, hotspots and travel times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from wayfold.functions.grid import CELL_COLUMNS, cell_columns, cell_from_id, cell_id
from wayfold.operators.blocks import (
    BLOCK_KEY,
    POINT_KEY,
    Scope,
    deduplicate_by_block,
    with_previous,
)
from wayfold.operators.frames import union_by_name
from wayfold.operators.graphs import label_connected_cells, shortest_paths
from wayfold.operators.polygons import _rasterize_areas
from wayfold.operators.reducers import Measure, first_value
from wayfold.operators.trips import leg_seconds, reduce_trips, get_trip_endpoints
from wayfold.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]


def cell_entries(points: DataFrame, cells_per_degree: int, within: Scope) -> DataFrame:
    """Return the points where a trip or segment starts or enters a new grid cell.

    ``cell`` is the current ``cell_id``. ``previous_cell`` is the preceding one, or null for the first point.
    """
    cells = points.withColumn("cell", cell_id(*cell_columns(cells_per_degree).values()))
    return with_previous(cells, ["cell"], within).filter(
        ~col("cell").eqNullSafe(col("previous_cell"))
    )


def density_grid(
    points: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Count points and distinct trips per grid cell at each ``cells_per_degree`` resolution."""
    return (
        deduplicate_by_block(points.select(*POINT_KEY, *_POSITION_COLUMNS))
        .withColumn(
            "cells_per_degree", explode(lit(list(zoom_levels)).cast("array<bigint>"))
        )
        .withColumns(cell_columns(col("cells_per_degree")))
        .groupBy("cells_per_degree", *CELL_COLUMNS)
        .agg(count("*").alias("points"), count_distinct("trip").alias("trips"))
    )


def area_traffic(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the points, distinct trips, origins and destinations inside each polygon."""
    unique_points = deduplicate_by_block(points).select(
        "trip", lit("point").alias("role"), *_POSITION_COLUMNS
    )
    matches = _rasterize_areas(
        union_by_name(unique_points, get_trip_endpoints(points, _POSITION_COLUMNS)),
        areas,
    )
    counts = matches.groupBy("area_id").agg(
        count_if(col("role") == "point").alias("points"),
        count_distinct("trip").alias("trips"),
        count_if(col("role") == "origin").alias("origins"),
        count_if(col("role") == "destination").alias("destinations"),
    )
    return (
        areas.drop("ring").join(counts, "area_id", "left").fillna(0, counts.columns[1:])
    )


def demand_hotspots(
    points: DataFrame,
    cells_per_degree: int = 1000,
    min_endpoints: int = 3,
    mean_multiplier: int = 2,
) -> DataFrame:
    """Return cells with high endpoint density, each labelled with its hotspot (connected component)."""
    endpoints = get_trip_endpoints(points, _POSITION_COLUMNS).withColumns(
        cell_columns(cells_per_degree)
    )
    cells = materialize(
        endpoints.groupBy(*CELL_COLUMNS).agg(count("*").alias("endpoints"))
    )
    cell_count, endpoint_count = cells.agg(count("*"), F.sum("endpoints")).first()
    meets_threshold = col("endpoints") >= -(
        -mean_multiplier * (endpoint_count or 0) // max(cell_count, 1)
    )
    dense_cells = label_connected_cells(
        cells.filter((col("endpoints") >= min_endpoints) & meets_threshold)
    )
    totals = dense_cells.groupBy("component").agg(
        count("*").alias("hotspot_cells"), F.sum("endpoints").alias("hotspot_endpoints")
    )
    hotspot_y, hotspot_x = cell_from_id(col("component"))
    return dense_cells.join(totals, "component").select(
        *CELL_COLUMNS,
        "endpoints",
        hotspot_y.alias("hotspot_y"),
        hotspot_x.alias("hotspot_x"),
        *totals.columns[1:]
    )


def shortest_travel_times(
    points: DataFrame, cells_per_degree: int = 200, max_move_seconds: float = 600.0
) -> DataFrame:
    """Compute the shortest travel time in ``seconds`` from the most common origin cell to each cell.

    The cost of an edge is the mean time that recorded trips took from entering its source cell
    to entering its target cell.
    """
    timed_points = points.filter(col("time").isNotNull())
    entries = materialize(
        cell_entries(timed_points, cells_per_degree, "segment").select(
            *BLOCK_KEY, "step", "time", "cell"
        )
    )
    edges = (
        with_previous(entries, ["time", "cell"], "segment")
        .withColumn("seconds", leg_seconds())
        .filter((col("seconds") > 0) & (col("seconds") <= max_move_seconds))
        .groupBy(col("previous_cell").alias("node"), col("cell").alias("target"))
        .agg(avg("seconds").alias("cost"))
    )
    origins = reduce_trips(entries, {"node": Measure(first_value, col("cell"))})
    source_node = (
        origins.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    )
    return (
        shortest_paths(edges, source_node)
        .select(*cell_from_id(col("node")), "cost")
        .toDF(*CELL_COLUMNS, "seconds")
    )
