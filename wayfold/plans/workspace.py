"""Storage layout for the trip job's outputs."""

from pyspark.sql import SparkSession

from wayfold.sources import files
from wayfold.sources.keyed_table import KeyedTable
from wayfold.sources.layers import ENRICHED_SCHEMA, POINTS_SCHEMA, Layer
from wayfold.sources.sql_tables import SqlTables, open_tables

POINT_TABLE = "feature_data"
TRIP_TABLE = "compact_data"
REPORT_TABLE = "report_cube"

_FINISHED_MARKER = "finished"
_APPLIED_CHANGES_SCHEMA = "file_path string, changed_at timestamp_ntz, change_id bigint"


class Workspace:
    """The layers, SQL tables and stage completion markers of one deployment, under a shared root folder.

    Attributes:
        merged: The points of all accepted recordings.
        enriched: The same points, with addresses on each trip's endpoints.
        rejected: The recordings that produced no trip, with the rejection reason.
        applied_changes: For each file, the latest change applied to the tables since they were built.
        tables: The point table, the trip table and the report table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: SqlTables | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.merged = Layer(spark, f"{folder}/merged", POINTS_SCHEMA)
        self.enriched = Layer(spark, f"{folder}/enriched", ENRICHED_SCHEMA)
        self.rejected = KeyedTable(
            spark,
            f"{folder}/rejected",
            "file_path string, reason string",
            ["file_path"],
        )
        self.applied_changes = KeyedTable(
            spark, f"{folder}/applied_changes", _APPLIED_CHANGES_SCHEMA, ["file_path"]
        )
        self.tables = tables or open_tables(spark, f"{folder}/tables")

    def is_finished(self, stage: str) -> bool:
        """Return whether ``stage`` has completed since it or any upstream stage last started."""
        return files.read_text_file(self.spark, self._note(stage)) == _FINISHED_MARKER

    def set_finished(self, stage: str, finished: bool) -> None:
        """Record whether the output of ``stage`` is complete and up to date."""
        if finished != self.is_finished(stage):
            files.write_text_file(
                self.spark,
                self._note(stage),
                _FINISHED_MARKER if finished else "pending",
            )

    def _note(self, stage: str) -> str:
        return f"{self.folder}/progress/{stage}"
