"""Validate raw files before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, flatten, octet_length, when

from wayfold.operators.sizing import ensure_min_parallelism
from wayfold.scratch import materialize
from wayfold.sources import gpx
from wayfold.sources.layers import save_layer
from wayfold.sources.track_folder import FileFilter

SKIPPED = "skipped"


def validate_files(
    documents: DataFrame, quarantine_path: str, file_filter: FileFilter = FileFilter()
) -> DataFrame:
    """Return each file's ``status``, size and point counts, and write invalid files to ``quarantine_path``.

    Files excluded by ``file_filter`` are marked ``'skipped'`` without being parsed; for the other statuses see
    ``parse_documents``. The quarantine is a new layer with each invalid file's path, status and text.
    """
    is_selected = file_filter.includes(col("file_path"))
    parsed = gpx.parse_documents(
        ensure_min_parallelism(documents).withColumn(
            "selected_text", when(is_selected, col("file_text"))
        ),
        "selected_text",
    )
    points = flatten("segments")
    untimed_points = F.filter(points, lambda point: point.time.isNull())
    is_invalid = ~col("status").isin(gpx.OK, SKIPPED)
    with gpx.limit_arrow_batch_size(documents.sparkSession):
        results = materialize(
            parsed.withColumn(
                "status", when(is_selected, col("status")).otherwise(SKIPPED)
            ).select(
                "file_path",
                "status",
                octet_length("file_text").cast("long").alias("size_bytes"),
                array_size(points).cast("long").alias("points"),
                array_size(untimed_points).cast("long").alias("untimed_points"),
                when(is_invalid, col("file_text")).alias("file_text"),
            )
        )
    save_layer(
        results.filter(is_invalid)
        .select("file_path", "status", "file_text")
        .hint("rebalance"),
        quarantine_path,
    )
    return results.drop("file_text")
