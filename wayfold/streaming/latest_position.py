"""The last known position of each device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold.operators.fixes import validate_fixes
from wayfold.operators.frames import keep_last
from wayfold.operators.places import PlaceIndex
from wayfold.scratch import materialize
from wayfold.session import session_settings
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.job import StreamJob

_POSITION_SCHEMA = (
    "device_id bigint, fix_id bigint, trip string, time timestamp_ntz, "
    "latitude double, longitude double, city string, suburb string"
)


class LatestPositions(StreamJob):
    """Maintains the latest valid fix per device, enriched with its city and suburb.

    A streaming aggregation keeps one state row per device, so an older fix never overwrites a newer
    one. Only the devices present in a micro-batch are reverse geocoded and upserted.
    """

    def __init__(self, spark: SparkSession, folder: str, place_index: PlaceIndex):
        super().__init__(spark, folder)
        self._index = place_index
        self._positions = KeyedTable(
            spark, f"{folder}/positions", _POSITION_SCHEMA, ["device_id"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = validate_fixes(source_df).filter(col("reason").isNull())
        fixes_df = valid_df.select(
            "device_id", "fix_id", "trip", "time", "latitude", "longitude"
        )
        return keep_last(fixes_df, ["device_id"], ["time", "fix_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        # Spark disables AQE for stateful streams. Re-enable it, since the remaining steps are batch operations.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self._positions.upsert(self._index.locate(updates_df, ["city", "suburb"]))

    def result(self) -> DataFrame:
        return self._positions.read()
