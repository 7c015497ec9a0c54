"""Predict a trip's most likely destinations from its origin and start time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    hour,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from wayfold.functions import clock
from wayfold.functions.grid import CELL_COLUMNS, cell_columns, cell_id
from wayfold.operators.frames import union_by_name
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize

_DAY_PART_HOURS = 6
# An origin context approaches full weight once its historical trip count is well above this.
_SMOOTHING_TRIPS = 5


def predict_destinations(
    trips: DataFrame, cutoff: str, top_k: int = 3, cells_per_degree: int = 50
) -> DataFrame:
    """Predict the ``top_k`` destination cells for each trip from ``cutoff`` onwards, training on earlier trips.

    ``trips`` is the output of ``trip_ends``. Historical trips vote for their destination if they
    share an origin context: the same cell and time of day, the same cell, or progressively coarser cells.
    The most frequent destinations overall fill any remaining ranks.
    """
    timed_trips = trips.filter(col("start_time").isNotNull()).withColumns(
        cell_columns(cells_per_degree, "destination_")
    )
    is_past = (col("start_time") < clock.timestamp_literal(cutoff)).alias("is_past")
    features = materialize(
        timed_trips.select(
            "trip",
            is_past,
            _origin_context_keys(cells_per_degree).alias("kinds"),
            *CELL_COLUMNS
        )
    )
    history = features.filter("is_past")
    trips_to_predict = features.filter(~col("is_past")).select("trip", "kinds")

    counts = (
        history.select(explode("kinds").alias("kind"), *CELL_COLUMNS)
        .groupBy("kind", *CELL_COLUMNS)
        .count()
    )
    smoothed_total = F.sum("count").over(Window.partitionBy("kind")) + _SMOOTHING_TRIPS
    votes = counts.select(
        "kind", *CELL_COLUMNS, (col("count") / smoothed_total).alias("vote")
    )
    top_destinations = (
        history.groupBy(*CELL_COLUMNS)
        .count()
        .orderBy(desc("count"), *CELL_COLUMNS)
        .limit(top_k)
    )

    contexts = trips_to_predict.select("kinds").distinct()
    candidates = contexts.withColumn("kind", explode("kinds")).join(votes, "kind")
    fallback = contexts.select(
        "kinds",
        top_destinations.agg(collect_list(struct("*"))).scalar().alias("commonest"),
    )
    rank_window = Window.partitionBy("kinds").orderBy(
        desc("vote"), desc("count"), *CELL_COLUMNS
    )
    ranked = (
        union_by_name(candidates, fallback.select("kinds", inline("commonest")))
        .groupBy("kinds", *CELL_COLUMNS)
        .agg(F.round(F.sum("vote"), 12).alias("vote"), F.max("count").alias("count"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
    )
    return trips_to_predict.join(splittable(ranked), "kinds").select(
        "trip", col("position").cast("long"), *CELL_COLUMNS
    )


def _origin_context_keys(cells_per_degree: int) -> Column:
    def origin_cell(scale: int) -> Column:
        return cell_id(*cell_columns(lit(cells_per_degree / scale), "origin_").values())

    day_part = floor(hour("start_time") / _DAY_PART_HOURS)
    contexts = [
        (origin_cell(1), day_part),
        (origin_cell(1),),
        (origin_cell(3),),
        (origin_cell(10),),
        (origin_cell(50),),
    ]
    return array(
        *(xxhash64(lit(level), *columns) for level, columns in enumerate(contexts))
    )
