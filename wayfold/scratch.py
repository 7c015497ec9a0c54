"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wayfold.session import session_settings
from wayfold.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Only a local session may go without one; it gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wayfold-")
        _remove_at_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def next_run_path(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return the next ``run-N`` path in ``output_dir`` (a scratch path if unset), so reruns never overwrite data."""
    if not output_dir:
        return new_scratch_path(spark, prefix)
    matches = (
        re.fullmatch(r"run-(\d+)", name)
        for name in files.list_folder(spark, output_dir)
    )
    return f"{output_dir}/run-{1 + max((int(match[1]) for match in matches if match), default=0)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, for results that are large or benefit from column pruning.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. It is written to
    a dedicated directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    _remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, cache_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed result from ``cache_dir``, calling ``compute`` and writing its result on a cache miss.

    The result persists across applications. Each attempt gets its own subdirectory, so a failed attempt
    is neither read nor deleted.
    """
    attempt_paths = (
        f"{cache_dir}/{name}" for name in sorted(files.list_folder(spark, cache_dir))
    )
    table_path = next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_FINISHED")),
        None,
    )
    if table_path is None:
        table_path = next_run_path(spark, cache_dir, "attempt")
        compute().write.parquet(table_path, compression="zstd")
        files.write_text_file(spark, f"{table_path}/_FINISHED", "")
    return spark.read.parquet(files.escape_glob(table_path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark ``path`` for deletion on exit. Use only for a uniquely named directory created by this run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
