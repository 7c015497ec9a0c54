"""Incremental distance, duration and speed metrics for trips in progress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct

from wayfold.functions import clock
from wayfold.operators.blocks import aggregate_trips
from wayfold.operators.frames import with_position
from wayfold.operators.reducers import Measure, count_where, first_value, last_value
from wayfold.operators.sizing import filter_by_batch_keys
from wayfold.operators.trips import leg_km, with_duration_and_speed
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.clean_fixes import CleanFixes

_FIX_FIELDS = ("time", "latitude", "longitude")
_FIX_TYPE = "struct<time: timestamp_ntz, latitude: double, longitude: double>"
_SLICE_SCHEMA = f"trip string, slice bigint, fixes bigint, first {_FIX_TYPE}, last {_FIX_TYPE}, km double"
_TRIP_SCHEMA = (
    "trip string, fixes bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "elapsed_time bigint, distance double, average_speed double"
)


class LiveTripMetrics(CleanFixes):
    """Maintains one row of metrics per trip. Late fixes are ordered by event time and the distance is corrected.

    Trips are pre-aggregated into time slices. Each micro-batch recomputes only the affected slices, then
    merges the partial aggregates of their trips, so a long trip is never reprocessed from the start.
    """

    def __init__(
        self, spark: SparkSession, folder: str, slice_seconds: int = 15 * clock.MINUTE
    ):
        super().__init__(spark, folder, slice_seconds)
        self._slice = clock.time_slot(col("time"), slice_seconds)
        self._slices = KeyedTable(
            spark, f"{folder}/slices", _SLICE_SCHEMA, ["trip", "slice"]
        )
        self._trips = KeyedTable(spark, f"{folder}/trips", _TRIP_SCHEMA, ["trip"])

    def update(self, new_fixes_df: DataFrame, period_fixes_df: DataFrame) -> None:
        stored_df, new_fixes_df = (
            df.withColumn("slice", self._slice)
            for df in (period_fixes_df, new_fixes_df)
        )
        self._slices.upsert(
            _compute_slice_metrics(
                filter_by_batch_keys(stored_df, new_fixes_df, ["trip", "slice"])
            )
        )
        self._trips.upsert(
            _merge_slice_metrics(self._slices.read(like=new_fixes_df.select("trip")))
        )

    def result(self) -> DataFrame:
        return self._trips.read()


def _compute_slice_metrics(fixes_df: DataFrame) -> DataFrame:
    """Aggregate each slice as its own trip, so even a slice skewed by a stuck clock is processed in parallel."""
    ordered_df = with_position(
        fixes_df.select("trip", "slice", *_FIX_FIELDS), ["trip", *_FIX_FIELDS]
    )
    points_df = ordered_df.withColumns(
        {"trip": struct("trip", "slice"), "segment": lit(0), "step": col("position")}
    )
    fix = struct(*_FIX_FIELDS)
    measures = {
        "fixes": count_where(),
        "first": Measure(first_value, fix),
        "last": Measure(last_value, fix),
    }
    slices_df = aggregate_trips(
        points_df, measures, ["latitude", "longitude"], {"km": leg_km()}
    )
    return slices_df.select("trip.*", *measures, "km")


def _merge_slice_metrics(slices_df: DataFrame) -> DataFrame:
    trip_window = Window.partitionBy("trip").orderBy("slice")
    lag_cols = {
        f"previous_{name}": lag(f"last.{name}").over(trip_window)
        for name in ("latitude", "longitude")
    }
    return (
        slices_df.select("*", "first.latitude", "first.longitude")
        .withColumns(lag_cols)
        .withColumn("km", col("km") + coalesce(leg_km(), lit(0.0)))
        .groupBy("trip")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.min("first.time").alias("start_time"),
            F.max("last.time").alias("end_time"),
            F.sum("km").alias("distance"),
        )
        .transform(with_duration_and_speed)
    )
