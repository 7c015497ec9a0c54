"""Validation and deduplication of GPS fixes from the live feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from wayfold.functions import clock
from wayfold.operators.fixes import validate_fixes
from wayfold.operators.frames import null_safe_join
from wayfold.operators.sizing import filter_by_batch_keys
from wayfold.scratch import cached
from wayfold.sources import files
from wayfold.sources.tables import SCHEMAS
from wayfold.streaming.job import StreamJob

FIX_COLUMNS = ("device_id", "trip", "time", "latitude", "longitude", "elevation")

_STORED_SCHEMA = (
    "device_id bigint, trip string, time timestamp_ntz, latitude double, longitude double, "
    "elevation double, period bigint, batch bigint"
)
_REJECTED_SCHEMA = f"{SCHEMAS['live_fixes']}, reason string, batch bigint"


class CleanFixes(StreamJob):
    """Appends valid, deduplicated fixes to ``fixes`` and quarantines invalid ones in ``refused`` with a reason.

    Fixes are partitioned by event-time ``period``. Deduplication reads only the partitions affected by a
    micro-batch, regardless of how long the stream has run. Unlike watermark-based deduplication, it stays
    exact when a backlog arrives out of order. The period length is the least common multiple of one hour
    and ``slot_seconds``.

    Subclasses override ``update`` to maintain derived tables per time slot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, slot_seconds: int = clock.HOUR
    ):
        super().__init__(spark, folder)
        self._fixes = f"{folder}/fixes"
        self._refused = f"{folder}/refused"
        self._period = clock.time_slot(col("time"), math.lcm(clock.HOUR, slot_seconds))
        files.make_folder(spark, self._fixes)
        files.make_folder(spark, self._refused)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return validate_fixes(source_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._store(
                batch_df.filter(col("reason").isNotNull()).drop("time"),
                self._refused,
                batch_id,
            )
            valid_df = batch_df.filter(col("reason").isNull()).select(*FIX_COLUMNS)
            periods = valid_df.agg(collect_set(self._period)).first()[0]
            if not periods:
                return
            existing_df = self._read_periods(periods).filter(col("batch") < batch_id)
            self._store(
                _deduplicate_new_fixes(valid_df, existing_df).withColumn(
                    "period", self._period
                ),
                self._fixes,
                batch_id,
                "period",
            )
        period_fixes_df = self._read_periods(periods)
        new_fixes_df = period_fixes_df.filter(col("batch") == batch_id)
        if not new_fixes_df.isEmpty():
            self.update(
                new_fixes_df.select(*FIX_COLUMNS), period_fixes_df.select(*FIX_COLUMNS)
            )

    def update(self, new_fixes_df: DataFrame, period_fixes_df: DataFrame) -> None:
        """Update derived tables with a batch's new fixes. ``period_fixes_df`` has all stored fixes in their periods."""

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .parquet(self._fixes)
            .select(*FIX_COLUMNS)
        )

    def refused(self) -> DataFrame:
        """Return the rows that failed validation, each with its rejection ``reason``."""
        return (
            self.spark.read.schema(_REJECTED_SCHEMA)
            .parquet(self._refused)
            .drop("batch")
        )

    def _read_periods(self, periods: list[int]) -> DataFrame:
        """Read the given period partitions by path to avoid listing files in other partitions."""
        partition_paths = [f"{self._fixes}/period={period}" for period in periods]
        for path in partition_paths:
            files.make_folder(self.spark, path)
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .option("basePath", self._fixes)
            .parquet(*partition_paths)
        )

    @staticmethod
    def _store(df: DataFrame, folder: str, batch_id: int, *partition_cols: str) -> None:
        """Write a micro-batch idempotently: each batch has its own partitions, which a retry overwrites."""
        writer = (
            df.hint("rebalance", *partition_cols)
            .withColumn("batch", lit(batch_id))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, "overwrite", [*partition_cols, "batch"]
        )


def _deduplicate_new_fixes(fixes_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct fixes not in ``existing_df``, comparing only against rows from the same devices."""
    if existing_df.isEmpty():
        return fixes_df.distinct()
    return null_safe_join(
        fixes_df.distinct(),
        filter_by_batch_keys(existing_df, fixes_df, ["device_id"]),
        FIX_COLUMNS,
        "left_anti",
    )
