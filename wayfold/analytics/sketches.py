"""Map statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
    year,
)

from wayfold.analytics.maps import cell_entries
from wayfold.functions.grid import CELL_COLUMNS, cell_columns, cell_from_id
from wayfold.scratch import materialize


def daily_trip_sketches(
    points: DataFrame, cells_per_degree: int = 100, lg_config_k: int = 13
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the trips per cell and ``day`` (by default at most 8 KB, 1.2% error)."""
    return (
        points.filter(col("time").isNotNull())
        .withColumns(
            {**cell_columns(cells_per_degree), "day": col("time").cast("date")}
        )
        .groupBy(*CELL_COLUMNS, "day")
        .agg(hll_sketch_agg(xxhash64("trip"), lg_config_k).alias("sketch"))
    )


def trips_per_cell(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_trip_sketches`` to estimate distinct trips per cell, for each month and for ``'all'``."""
    month = format_string("%04d-%02d", year("day"), F.month("day"))
    return (
        sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy(*CELL_COLUMNS, "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_trips"))
    )


def frequent_moves(
    points: DataFrame, cells_per_degree: int = 200, min_share: float = 0.001
) -> DataFrame:
    """Return the cell-to-cell transitions that make up at least ``min_share`` of all transitions.

    A Misra-Gries summary with ``2 / min_share`` counters is guaranteed to contain every such heavy hitter.
    A second pass counts only those candidates.
    """
    entries = cell_entries(points, cells_per_degree, "segment")
    transitions = materialize(entries.select("previous_cell", "cell").dropna())
    transitions = transitions.withColumn("key", xxhash64("previous_cell", "cell"))
    candidates = transitions.freqItems(["key"], min_share / 2).select(
        explode("key_freqItems").alias("key")
    )
    return (
        transitions.join(broadcast(candidates), "key", "left_semi")
        .groupBy("previous_cell", "cell")
        .count()
        .filter(col("count") >= min_share * transitions.count() * (1 - 1e-12))
        .select(
            *cell_from_id(col("previous_cell")), *cell_from_id(col("cell")), "count"
        )
        .toDF("from_y", "from_x", "to_y", "to_x", "approx_moves")
    )
