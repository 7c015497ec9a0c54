"""Stratified sampling of whole trips, for exploring the data on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, xxhash64

from wayfold.functions import clock
from wayfold.operators.blocks import (
    deduplicate_by_block,
    join_trip_values,
    drop_block_key,
)
from wayfold.operators.frames import null_safe_join, with_position
from wayfold.operators.trips import trip_ends
from wayfold.scratch import materialize
from wayfold.sources.layers import save_layer


def sample_trips(
    trips: DataFrame, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of the ``n`` trips in each start hour, with their ``weight``.

    Trips are ranked by a hash of their name and ``seed``, so the sample doesn't depend on storage order.
    """
    trip_hours = trips.select(
        "trip", clock.hour_of_day(col("start_time")).alias("hour")
    )
    ranked = with_position(trip_hours, ["hour", xxhash64(lit(seed), "trip"), "trip"])
    # Safe to broadcast: at most 24 hours plus one stratum for trips without a start time.
    strata = ranked.groupBy("hour").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    sample_size = ceil(col("size") / downsample_factor)
    sampled = null_safe_join(ranked, broadcast(strata), ["hour"]).filter(
        col("position") - col("first") < sample_size
    )
    return sampled.select("trip", "hour", (col("size") / sample_size).alias("weight"))


def save_sample(
    points: DataFrame, output_dir: str, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Save all points of the trips from ``sample_trips`` as a new layer in ``output_dir``; return one row per trip."""
    sampled = materialize(sample_trips(trip_ends(points), downsample_factor, seed))
    saved = save_layer(
        drop_block_key(
            deduplicate_by_block(join_trip_values(points, sampled.select("trip")))
        ),
        output_dir,
    )
    point_counts = saved.groupBy("trip").agg(count("*").alias("points"))
    return sampled.join(point_counts, "trip").select("trip", "hour", "points", "weight")
