"""Main pipeline: build the point table and the trip table from a folder of GPX recordings.

==========  =====================  ================================================
Stage       Reads                  Overwrites
==========  =====================  ================================================
``ingest``  the recordings         the merged layer and the list of rejected files
``enrich``  the merged layer       the enriched layer
``points``  the enriched layer     SQL table ``feature_data``
``trips``   ``feature_data``       SQL table ``compact_data``
==========  =====================  ================================================
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from wayfold.analytics.demand import report_cube
from wayfold.operators.frames import union_by_name
from wayfold.operators.places import AddressSource, enrich_points
from wayfold.operators.trips import TRIP_METRIC_COLUMNS, point_features, trip_table
from wayfold.plans.workspace import POINT_TABLE, REPORT_TABLE, TRIP_TABLE, Workspace
from wayfold.scratch import materialize_to_parquet
from wayfold.sources import gpx
from wayfold.sources.track_folder import TrackFolder

STAGES = ("ingest", "enrich", "points", "trips")

log = logging.getLogger(__name__)


class RejectedFileError(ValueError):
    """Raised in strict mode when a recording does not produce a trip."""


def ingest_recordings(
    workspace: Workspace, recordings: TrackFolder, strict: bool = False
) -> DataFrame:
    """Parse each recording once, record the rejected files, then overwrite and return the merged layer.

    With ``strict``, a rejected file raises ``RejectedFileError`` before the layer is modified.
    """
    with gpx.limit_arrow_batch_size(recordings.spark):
        parsed = materialize_to_parquet(
            gpx.parse_documents(recordings.read()).drop("file_text"), "parsed"
        )
    rejected = parsed.filter(col("status") != gpx.OK)
    workspace.rejected.replace(
        rejected.select("file_path", col("status").alias("reason"))
    )
    if strict and (
        first_rejected := workspace.rejected.read().orderBy("file_path").first()
    ):
        raise RejectedFileError(f"{first_rejected.file_path}: {first_rejected.reason}")
    workspace.merged.replace(gpx.explode_track_points(parsed))
    return workspace.merged.read()


def enrich(
    workspace: Workspace, address_source: AddressSource, points: DataFrame | None = None
) -> DataFrame:
    """Rebuild and return the enriched layer from ``points``, which defaults to the merged layer."""
    workspace.enriched.replace(
        enrich_points(
            workspace.merged.read() if points is None else points, address_source
        )
    )
    return workspace.enriched.read()


def publish_points(workspace: Workspace) -> DataFrame:
    """Rebuild and return the point table from the enriched layer, discarding any incremental changes."""
    applied_changes = workspace.applied_changes.read()
    if not applied_changes.isEmpty():
        workspace.applied_changes.replace(applied_changes.limit(0))
    return _publish_table(
        workspace, POINT_TABLE, point_features(workspace.enriched.read())
    )


def publish_trips(workspace: Workspace) -> DataFrame:
    """Rebuild and return the trip table from the point table."""
    return _publish_table(
        workspace, TRIP_TABLE, trip_table(workspace.tables.read(POINT_TABLE))
    )


def publish_report(workspace: Workspace) -> DataFrame:
    """Rebuild and return the demand report table from the trip table."""
    return _publish_table(
        workspace, REPORT_TABLE, report_cube(workspace.tables.read(TRIP_TABLE))
    )


def reconcile_row_counts(workspace: Workspace) -> DataFrame:
    """Return each published trip's row counts in both layers and the point table, with its metrics and cities.

    The three counts match unless a run has dropped or duplicated rows.
    """
    outputs = {
        "merged_rows": workspace.merged.read(),
        "enriched_rows": workspace.enriched.read(),
        "feature_rows": workspace.tables.read(POINT_TABLE),
    }
    tagged_rows = union_by_name(
        *(
            points.select("trip", lit(name).alias("output"))
            for name, points in outputs.items()
        )
    )
    counts = tagged_rows.groupBy("trip").agg(
        *(count_if(col("output") == name).alias(name) for name in outputs)
    )
    trips = (
        workspace.tables.read(TRIP_TABLE)
        .join(counts, "trip", "left")
        .fillna(0, list(outputs))
    )
    return trips.select(
        "trip", *outputs, *TRIP_METRIC_COLUMNS, "origin_city", "destination_city"
    )


def _publish_table(workspace: Workspace, table_name: str, df: DataFrame) -> DataFrame:
    workspace.tables.replace(table_name, df)
    return workspace.tables.read(table_name)


class TripJob:
    """Runs the stages in order and tracks their completion, so an interrupted run can be resumed.

    Only ``ingest`` needs ``recordings``, and only ``enrich`` needs ``address_source``.
    """

    def __init__(
        self,
        workspace: Workspace,
        recordings: TrackFolder | None = None,
        address_source: AddressSource | None = None,
        strict: bool = False,
    ):
        self.workspace = workspace
        self.recordings = recordings
        self.index = address_source
        self.strict = strict

    def run(self, *stages: str) -> DataFrame:
        """Run the given stages (all by default) and return the persisted output of the last one."""
        stages = stages or STAGES
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        if "ingest" in stages and self.recordings is None:
            raise ValueError("The stage 'ingest' needs a folder of recordings")
        if "enrich" in stages and self.index is None:
            raise ValueError("The stage 'enrich' needs places or a geocode cache")
        outputs = [self._run_stage(stage) for stage in STAGES if stage in stages]
        return outputs[-1]

    def resume(self) -> DataFrame:
        """Run the ``pending`` stages and return the trip table. Outputs of the other stages are unchanged."""
        if pending := self.pending():
            self.run(*pending)
        return self.workspace.tables.read(TRIP_TABLE)

    def pending(self) -> tuple[str, ...]:
        """Return the first stage whose output is missing, incomplete or stale, and all downstream stages."""
        for i, stage in enumerate(STAGES):
            if not (self.workspace.is_finished(stage) and self._has_output(stage)):
                return STAGES[i:]
        return ()

    def _run_stage(self, stage: str) -> DataFrame:
        log.info("Running stage %s in %s", stage, self.workspace.folder)
        for stale_stage in reversed(STAGES[STAGES.index(stage) :]):
            self.workspace.set_finished(stale_stage, False)
        match stage:
            case "ingest":
                output = ingest_recordings(self.workspace, self.recordings, self.strict)
            case "enrich":
                output = enrich(self.workspace, self.index)
            case "points":
                output = publish_points(self.workspace)
            case _:
                output = publish_trips(self.workspace)
        self.workspace.set_finished(stage, True)
        return output

    def _has_output(self, stage: str) -> bool:
        match stage:
            case "ingest":
                return self.workspace.merged.is_whole()
            case "enrich":
                return self.workspace.enriched.is_whole()
            case "points":
                return self.workspace.tables.exists(POINT_TABLE)
            case _:
                return self.workspace.tables.exists(TRIP_TABLE)
