"""Active trip counts per grid cell over a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, sequence

from wayfold.functions import clock
from wayfold.functions.grid import CELL_COLUMNS, cell_columns
from wayfold.operators.sizing import filter_by_batch_keys
from wayfold.scratch import materialize
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.clean_fixes import CleanFixes

_PRESENCE_KEY = ["slot", *CELL_COLUMNS, "trip"]
_PRESENCE_SCHEMA = (
    "slot bigint, cell_y bigint, cell_x bigint, trip string, fixes bigint"
)
_COUNT_KEY = ["period_start", *CELL_COLUMNS]
_COUNT_SCHEMA = "period_start timestamp_ntz, cell_y bigint, cell_x bigint, fixes bigint, trips bigint"


class ActiveTrips(CleanFixes):
    """Maintains fix counts and exact distinct trip counts per grid cell and sliding window.

    A window spans ``slots_per_window`` slots of ``slot_seconds`` and slides by one slot. Fixes are
    pre-aggregated by trip, slot and cell. The windows affected by a micro-batch are then recomputed
    from those counts, so late fixes are assigned to the correct event-time windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cells_per_degree: int = 10,
        slot_seconds: int = 5 * clock.MINUTE,
        slots_per_window: int = 3,
    ):
        super().__init__(spark, folder, slot_seconds)
        self._slot_seconds = slot_seconds
        self._reach = slots_per_window - 1
        self._location = {
            "slot": clock.time_slot(col("time"), slot_seconds),
            **cell_columns(cells_per_degree),
        }
        self._presence = KeyedTable(
            spark, f"{folder}/presence", _PRESENCE_SCHEMA, _PRESENCE_KEY
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", _COUNT_SCHEMA, _COUNT_KEY)

    def update(self, new_fixes_df: DataFrame, period_fixes_df: DataFrame) -> None:
        batch_keys_df = materialize(
            new_fixes_df.withColumns(self._location).select(*_PRESENCE_KEY).distinct()
        )
        fixes_df = filter_by_batch_keys(
            period_fixes_df.withColumns(self._location), batch_keys_df, _PRESENCE_KEY
        )
        self._presence.upsert(
            fixes_df.groupBy(*_PRESENCE_KEY).agg(count("*").alias("fixes"))
        )

        nearby_slots = explode(
            sequence(col("slot") - self._reach, col("slot") + self._reach)
        )
        presence_df = self._presence.read(
            like=batch_keys_df.select(nearby_slots.alias("slot"), *CELL_COLUMNS)
        )
        grouped = filter_by_batch_keys(
            self._in_periods(presence_df), self._in_periods(batch_keys_df), _COUNT_KEY
        ).groupBy(*_COUNT_KEY)
        self._counts.upsert(
            grouped.agg(
                F.sum("fixes").alias("fixes"), count_distinct("trip").alias("trips")
            )
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _in_periods(self, df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "opening", explode(sequence(col("slot") - self._reach, "slot"))
        )
        return exploded_df.withColumn(
            "period_start", clock.slot_start(col("opening"), self._slot_seconds)
        )
