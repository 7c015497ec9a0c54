"""Sessionization of GPS fixes per device, across trip boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
)

from wayfold.functions import clock
from wayfold.operators.frames import union_by_name
from wayfold.operators.sizing import filter_by_batch_keys
from wayfold.scratch import materialize
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.clean_fixes import CleanFixes

_SPAN_SCHEMA = "start_time timestamp_ntz, end_time timestamp_ntz, fixes bigint"
_BURST_KEY = ["slot", "device_id", "trip"]
_BURST_SCHEMA = f"device_id bigint, slot bigint, trip string, {_SPAN_SCHEMA}"
_SESSION_KEY = ["device_id", "start_time"]
_SESSION_SCHEMA = f"device_id bigint, {_SPAN_SCHEMA}, trips bigint"


class DeviceSessions(CleanFixes):
    """Maintains one row per device session. An inactivity gap longer than ``gap_seconds`` ends a session.

    Sessions are stored while still open, and a late fix can extend one or merge two. Fixes are pre-aggregated
    into bursts, one per device, trip and time slot. The slot length equals the gap, so a slot never contains
    two sessions, and the size of the per-device sort is bounded by elapsed time rather than by the fix count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * clock.MINUTE
    ):
        super().__init__(spark, folder, gap_seconds)
        self._gap_seconds = gap_seconds
        self._bursts = KeyedTable(spark, f"{folder}/bursts", _BURST_SCHEMA, _BURST_KEY)
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, _SESSION_KEY
        )

    def update(self, new_fixes_df: DataFrame, period_fixes_df: DataFrame) -> None:
        new_fixes_df = new_fixes_df.withColumn("slot", self._slot("time"))
        fixes_df = filter_by_batch_keys(
            period_fixes_df.withColumn("slot", self._slot("time")),
            new_fixes_df,
            _BURST_KEY,
        )
        time_bounds = F.min("time").alias("start_time"), F.max("time").alias("end_time")
        self._bursts.upsert(
            fixes_df.groupBy(*_BURST_KEY).agg(*time_bounds, count("*").alias("fixes"))
        )

        min_event_time = clock.timestamp_literal(
            new_fixes_df.agg(F.min("time").cast("string")).first()[0]
        )
        is_merge_candidate = col("end_time") >= clock.add_seconds(
            min_event_time, -self._gap_seconds
        )
        sessions_df = (
            self._sessions.read(like=new_fixes_df.select("device_id"))
            .filter(is_merge_candidate)
            .drop("fixes", "trips")
        )
        spans_df = materialize(
            self._merge(
                sessions_df, new_fixes_df.groupBy("device_id", "slot").agg(*time_bounds)
            )
        )
        self._sessions.upsert(
            self._recount(spans_df), replacing=spans_df.filter(col("slot").isNull())
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _slot(self, time_col: str) -> Column:
        return clock.time_slot(col(time_col), self._gap_seconds)

    def _merge(self, sessions_df: DataFrame, new_spans_df: DataFrame) -> DataFrame:
        """Assign a ``session`` number to existing and new time spans, keeping only sessions with new fixes."""
        device_window = Window.partitionBy("device_id").orderBy("start_time", "slot")
        previous_max_end = F.max("end_time").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            clock.seconds_between(previous_max_end, col("start_time"))
            > self._gap_seconds
        )
        return (
            union_by_name(sessions_df, new_spans_df)
            .withColumn("after_gap", is_new_session)
            .withColumn("session", count_if("after_gap").over(device_window))
            .withColumn(
                "arrivals",
                count("slot").over(Window.partitionBy("device_id", "session")),
            )
            .filter(col("arrivals") > 0)
        )

    def _recount(self, spans_df: DataFrame) -> DataFrame:
        """Recompute each changed session by aggregating the bursts in the slots it covers."""
        slots = explode(
            sequence(self._slot("start_time"), self._slot("end_time"))
        ).alias("slot")
        session_slots_df = spans_df.select("device_id", "session", slots).distinct()
        return (
            self._bursts.read(like=session_slots_df)
            .join(session_slots_df, ["device_id", "slot"])
            .groupBy("device_id", "session")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("fixes").alias("fixes"),
                count_distinct("trip").alias("trips"),
            )
            .drop("session")
        )
