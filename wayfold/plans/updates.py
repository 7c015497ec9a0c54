"""Incrementally update the point and trip tables as recordings are added, replaced and deleted.

Each trip depends only on its source file, so an update reprocesses only the affected files.
The merged and enriched layers keep the state of the last full run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wayfold.operators.places import AddressSource
from wayfold.operators.sizing import ensure_min_parallelism
from wayfold.operators.summaries import (
    build_point_table,
    summarise_trips,
    build_trip_table,
)
from wayfold.plans.workspace import POINT_TABLE, TRIP_TABLE, Workspace
from wayfold.scratch import materialize
from wayfold.sources import gpx
from wayfold.sources.track_folder import FileFilter

_CHANGE_ORDER = ("changed_at", "change_id")


def upsert_recordings(
    workspace: Workspace, documents: DataFrame, address_source: AddressSource
) -> None:
    """Upsert the files in ``documents`` into the point and trip tables; a null ``file_text`` is a delete.

    A rejected file has its trip removed and is recorded with the rejection reason. This operation
    is idempotent.
    """
    is_deleted = col("file_text").isNull().alias("deleted")
    with gpx.limit_arrow_batch_size(documents.sparkSession):
        parsed = materialize(
            gpx.parse_documents(documents).select(
                "file_path", is_deleted, "status", "segments"
            )
        )
    points = gpx.explode_track_points(parsed)
    summaries = materialize(summarise_trips(points, address_source))

    affected_trips = parsed.select(col("file_path").alias("trip"))
    workspace.tables.replace_trips(
        POINT_TABLE, affected_trips, build_point_table(points, summaries)
    )
    workspace.tables.replace_trips(
        TRIP_TABLE, affected_trips, build_trip_table(summaries)
    )
    rejected = parsed.filter((col("status") != gpx.OK) & ~col("deleted"))
    rejection_reasons = rejected.select(
        "file_path", col("status").alias("reason")
    ).distinct()
    workspace.rejected.upsert(rejection_reasons, replacing=parsed)


def apply_changes(
    workspace: Workspace,
    changes: DataFrame,
    address_source: AddressSource,
    file_filter: FileFilter = FileFilter(),
) -> None:
    """Apply one batch of ``put`` and ``delete`` changes to the point and trip tables.

    The latest change per path, ordered by ``changed_at`` then ``change_id``, takes precedence across batches.
    Applied changes are recorded, with deletes as tombstones, so a late-arriving put never restores a deleted
    trip. They are recorded last, so a partially applied batch is safe to retry.
    """
    applied_changes = workspace.applied_changes
    latest_changes = materialize(
        applied_changes.newer(
            changes.filter(file_filter.includes(col("file_path"))), _CHANGE_ORDER
        )
    )
    if latest_changes.isEmpty():
        return
    file_text = when(col("change_kind") == "put", coalesce("file_text", lit(""))).alias(
        "file_text"
    )
    upsert_recordings(
        workspace,
        ensure_min_parallelism(latest_changes.select("file_path", file_text)),
        address_source,
    )
    applied_changes.upsert(latest_changes.select("file_path", *_CHANGE_ORDER))
