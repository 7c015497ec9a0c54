"""Infer a street network from GPS tracks and compute the demand and speed on each street.

Legs are rasterised onto a fine grid, the cells used by several trips are thinned to centre lines, and
the lines are split at junctions (based on Biagioni and Eriksson, "Map Inference in the Face of Noise
and Disparity", 2012). A street is an edge from one junction or dead end to the next.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    struct,
    when,
)

from wayfold.functions.geodesy import KM_PER_DEGREE, wrap_longitude
from wayfold.functions.grid import (
    CELL_COLUMNS,
    cell_columns,
    cell_from_id,
    cell_id,
    tile_key,
)
from wayfold.functions.numbers import speed_kmh
from wayfold.models import centre_lines
from wayfold.operators.blocks import BLOCK_KEY
from wayfold.operators.frames import union_by_name
from wayfold.operators.graphs import label_connected_cells
from wayfold.operators.sizing import (
    broadcast_if_small,
    scale_shuffle_partitions,
    spread,
    estimate_point_count,
)
from wayfold.operators.trips import with_leg_metrics
from wayfold.scratch import materialize

CELLS_PER_DEGREE = 4000

_VISIT_TILE_BITS = 8


class StreetRules(NamedTuple):
    """Thresholds for street inference and map matching.

    Attributes:
        max_kmh: Maximum plausible speed. Faster legs are dropped as GPS jumps.
        pause_seconds: Maximum duration of a timed leg. Longer or zero-duration legs have no usable speed.
        untimed_km: Maximum length of a leg with no usable speed. Longer ones are dropped as recording gaps.
        sharp_km: Maximum leg length for full weight in street inference. Longer legs may cut corners, so they
            are weighted inversely to their length. They still count in full towards demand and speed.
        min_trips: Minimum weighted trip count for a cell to be part of a street.
        min_cells: Minimum street length in cells. Shorter lines are treated as part of a wide junction.
        used_km: A trip matches a street if it covers this distance or half the street, whichever is shorter.
    """

    max_kmh: float = 200
    pause_seconds: float = 300
    untimed_km: float = 1.0
    sharp_km: float = 0.25
    min_trips: float = 2
    min_cells: int = 3
    used_km: float = 0.2


class StreetNetwork(NamedTuple):
    """The street network returned by ``learn_streets``.

    Attributes:
        streets: ``street_id``, ``length_km``, and the node and position of both endpoints. Connected
            streets share a node.
        cells: The ``street_id`` of every raster cell on or beside a street.
    """

    streets: DataFrame
    cells: DataFrame


def street_traffic(points: DataFrame, rules: StreetRules = StreetRules()) -> DataFrame:
    """Infer the streets, match trips to them, and return each street's ``trips``, ``travelled_km`` and ``speed``.

    Unmatched travel is reported in an extra row with a null ``street_id``, so ``travelled_km`` sums
    to the total length of all valid legs.
    """
    with scale_shuffle_partitions(points):
        visits = materialize(cell_visits(points, rules))
        network = learn_streets(visits, rules)
        by_street = match_trips(visits, network, rules).groupBy("street_id")
        totals = materialize(
            by_street.agg(
                count("*").alias("trips"),
                F.sum("km").alias("travelled_km"),
                speed_kmh(F.sum("timed_km"), F.sum("seconds")).alias("speed"),
            )
        )
    return network.streets.join(totals, "street_id", "full").fillna(
        0, ["trips", "travelled_km"]
    )


def cell_visits(points: DataFrame, rules: StreetRules = StreetRules()) -> DataFrame:
    """Rasterise valid legs and aggregate ``km``, ``timed_km``, ``seconds`` and ``weight`` per trip and cell."""
    legs = with_leg_metrics(points.drop("elevation"), within="segment")
    has_speed = (col("leg_seconds") > 0) & (col("leg_seconds") <= rules.pause_seconds)
    is_valid = when(has_speed, col("leg_speed") <= rules.max_kmh).otherwise(
        col("leg_km") <= rules.untimed_km
    )
    valid_legs = legs.where(col("previous_latitude").isNotNull() & is_valid)
    half_cell_km = (
        KM_PER_DEGREE
        / CELLS_PER_DEGREE
        / 2
        * greatest(cos(radians("latitude")), lit(0.1))
    )
    num_pieces = col("pieces")
    fraction = (col("piece") - 0.5) / col("pieces")

    def interpolate(name: str, wrap=lambda degrees: degrees) -> Column:
        return wrap(
            col(f"previous_{name}")
            + wrap(col(name) - col(f"previous_{name}")) * fraction
        )

    block_visits = (
        valid_legs.withColumn("pieces", floor(col("leg_km") / half_cell_km) + 1)
        .withColumn("piece", explode(sequence(lit(1), num_pieces)))
        .withColumns(
            {
                "latitude": interpolate("latitude"),
                "longitude": interpolate("longitude", wrap_longitude),
            }
        )
        .withColumns(cell_columns(CELLS_PER_DEGREE))
        .groupBy(*BLOCK_KEY, *CELL_COLUMNS)
        .agg(
            F.sum(col("leg_km") / num_pieces).alias("km"),
            F.sum(when(has_speed, col("leg_km") / num_pieces)).alias("timed_km"),
            F.sum(when(has_speed, col("leg_seconds") / num_pieces)).alias("seconds"),
            (rules.sharp_km / greatest(F.min("leg_km"), lit(rules.sharp_km))).alias(
                "weight"
            ),
        )
        .withColumn(
            "tile", tile_key(cell_id(*map(col, CELL_COLUMNS)), _VISIT_TILE_BITS)
        )
    )
    # Partition by trip and tile so that cells compress well and can be pre-aggregated per street before a shuffle.
    tiled = spread(block_visits, ["trip", "tile"], estimate_point_count(points))
    return (
        tiled.groupBy("trip", "tile", *CELL_COLUMNS)
        .agg(*_travel_sums(), F.max("weight").alias("weight"))
        .drop("tile")
    )


def _travel_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("km", "timed_km", "seconds")]


def learn_streets(
    visits: DataFrame, rules: StreetRules = StreetRules(), tile_cells: int = 256
) -> StreetNetwork:
    """Infer the street network from the cells in ``cell_visits`` that meet ``rules.min_trips``."""
    # Round weights up to multiples of 1/16 so that the floating-point sum is exact and order-independent.
    weighted_trip_count = (F.sum(ceil(col("weight") * 16)) / 16).alias("trips")
    tiled = (
        visits.groupBy(*CELL_COLUMNS)
        .agg(weighted_trip_count)
        .where(col("trips") >= rules.min_trips)
    )
    for axis in "yx":
        tile_bounds = (
            floor((col(f"cell_{axis}") + sign * centre_lines.MARGIN) / tile_cells)
            for sign in (-1, 1)
        )
        tiled = tiled.withColumn(f"tile_{axis}", explode(sequence(*tile_bounds)))
    # Tiles are cheap to shuffle but expensive to trace, so set the partition count to prevent AQE coalescing.
    num_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    traced = materialize(
        tiled.repartition(num_partitions, "tile_y", "tile_x")
        .groupBy("tile_y", "tile_x")
        .applyInPandas(
            lambda cells: centre_lines.trace_tile(cells, tile_cells, CELLS_PER_DEGREE),
            centre_lines.SCHEMA,
        )
    )

    line_cells = traced.where(col("kind").isin("end", "middle"))
    lines = materialize(
        label_connected_cells(line_cells).withColumnRenamed("component", "street_id")
    )
    # A closed loop has no endpoints, so use its minimum cell ID as both start and end.
    cell = cell_id(col("cell_y"), col("cell_x"))
    from_cell, to_cell = (
        coalesce(agg_fn(when(col("kind") == "end", cell)), F.min(cell))
        for agg_fn in (F.min, F.max)
    )
    edges = materialize(
        lines.groupBy("street_id")
        .agg(
            from_cell.alias("from_cell"),
            to_cell.alias("to_cell"),
            (F.sum("degrees") * KM_PER_DEGREE).alias("length_km"),
            count("*").alias("cells"),
        )
        .where(col("cells") >= rules.min_cells)
    )
    junction_cells = union_by_name(
        traced.where(col("kind") == "junction"),
        lines.join(edges, "street_id", "left_anti"),
    )
    streets = materialize(
        _snap_to_junctions(
            edges, label_connected_cells(junction_cells.select(*CELL_COLUMNS))
        )
    )
    cells = traced.join(
        lines.select("line_y", "line_x", "street_id"), ["line_y", "line_x"]
    )
    return StreetNetwork(
        streets,
        cells.join(streets, "street_id", "left_semi").select(
            *CELL_COLUMNS, "street_id"
        ),
    )


def _snap_to_junctions(edges: DataFrame, junction_cells: DataFrame) -> DataFrame:
    """Snap each edge endpoint to the centroid of its adjacent junction, if any, and update ``length_km``."""
    y, x = map(col, CELL_COLUMNS)
    centroid = [
        avg(axis).over(Window.partitionBy("component")).alias(axis)
        for axis in CELL_COLUMNS
    ]
    neighbourhood = explode(
        array(*(cell_id(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)))
    )
    junction_lookup = (
        junction_cells.withColumn("middle", struct("component", *centroid))
        .withColumn("cell", neighbourhood)
        .groupBy("cell")
        .agg(F.min("middle").alias("middle"))
    )
    streets, node_column_names = edges, []
    for end in ("from", "to"):
        junction, (end_y, end_x) = col("middle"), cell_from_id(col(f"{end}_cell"))
        node_y = coalesce(junction.cell_y, end_y)
        node_x = coalesce(junction.cell_x, end_x)
        node_columns = {
            f"{end}_node": coalesce(junction.component, f"{end}_cell"),
            f"{end}_latitude": (node_y + 0.5) / CELLS_PER_DEGREE,
            f"{end}_longitude": (node_x + 0.5) / CELLS_PER_DEGREE,
        }
        snap_distance = hypot(
            node_y - end_y, (node_x - end_x) * cos(radians(node_y / CELLS_PER_DEGREE))
        )
        length_km = col("length_km") + snap_distance * (
            KM_PER_DEGREE / CELLS_PER_DEGREE
        )
        joined = streets.join(
            junction_lookup.withColumnRenamed("cell", f"{end}_cell"),
            f"{end}_cell",
            "left",
        )
        streets = joined.withColumns({**node_columns, "length_km": length_km}).drop(
            "middle"
        )
        node_column_names += node_columns
    return streets.select("street_id", *node_column_names, "length_km")


def match_trips(
    visits: DataFrame, network: StreetNetwork, rules: StreetRules = StreetRules()
) -> DataFrame:
    """Match ``cell_visits`` to streets, returning one row per trip and street with its distance and duration.

    Travel that is off the network or only crosses a street goes in one row per trip with a null ``street_id``.
    """
    sums = _travel_sums()
    cell = cell_id(*map(col, CELL_COLUMNS))
    street_lookup = broadcast_if_small(
        materialize(network.cells.select(cell.alias("cell"), "street_id"))
    )
    street_lengths = broadcast_if_small(
        network.streets.select("street_id", "length_km")
    )
    street_visits = visits.withColumn("cell", cell).join(street_lookup, "cell", "left")
    candidates = (
        street_visits.groupBy("trip", "street_id")
        .agg(*sums)
        .join(street_lengths, "street_id", "left")
    )
    is_match = col("km") >= least(col("length_km") / 2, lit(rules.used_km))
    nonzero_candidates = candidates.where(col("km") > 0)
    return nonzero_candidates.groupBy(
        "trip", when(is_match, col("street_id")).alias("street_id")
    ).agg(*sums)
