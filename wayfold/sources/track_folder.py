"""The landing directory for GPX recordings.

Files are listed and read on executors through PyArrow file systems (shared mounts, HDFS, S3 and others). Spark's
built-in file sources would hold every file name on the driver, skip empty files, and fail on names with a colon.
"""

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr

from wayfold.scratch import materialize
from wayfold.sources import files, gpx

_LISTING_SCHEMA = "file_path string, length bigint"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


@dataclass(frozen=True)
class FileFilter:
    """Selects recordings: files directly under ``prefix`` whose names end in ``suffix``.

    Matching is case-sensitive. Hidden files, whose names start with ``_`` or ``.``, are excluded.
    """

    prefix: str = "data/01_raw/"
    suffix: str = "gpx"

    def __post_init__(self):
        if self.prefix and not self.prefix.endswith("/"):
            raise ValueError(
                f"The prefix must be empty or end in '/', unlike {self.prefix!r}"
            )

    def includes(self, file_path: Column) -> Column:
        """Return a boolean column that is true where the relative path matches this filter."""
        file_name = substr(file_path, lit(len(self.prefix) + 1))
        return (
            file_path.startswith(self.prefix)
            & file_path.endswith(self.suffix)
            & ~file_name.rlike(r"\A[_.]|/")
        )


@dataclass(frozen=True)
class TrackFolder:
    """File source for recordings under ``root``. Each trip is identified by its file path relative to ``root``."""

    spark: SparkSession
    root: str
    selection: FileFilter = FileFilter()

    @property
    def path(self) -> str:
        """The directory that directly contains the recordings."""
        return f"{self.root}/{self.selection.prefix}"

    def list_files(self) -> DataFrame:
        """Return the ``file_path`` of every recording, including empty files, without opening any."""
        return self._listing().select("file_path")

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Return ``file_path`` and ``file_text`` for all recordings, or for one micro-batch from ``arrivals``.

        A file deleted after it was listed is read as empty.
        """
        listing_df = materialize(self._listing()) if listing_df is None else listing_df
        read_cost_bytes = (
            listing_df.agg(F.sum(col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        num_tasks = max(
            math.ceil(read_cost_bytes / _BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        read_files = partial(_read_files, files.to_arrow_uri(self.spark, self.root))
        raw_df = listing_df.repartition(num_tasks, "file_path").mapInArrow(
            read_files, "file_path string, content binary"
        )
        return raw_df.select(
            "file_path", col("content").cast("string").alias("file_text")
        )

    def read_points(self) -> DataFrame:
        """Return the track points of all recordings that parse into a trip."""
        return gpx.explode_track_points(gpx.parse_documents(self.read()))

    def arrivals(self, log_path: str, files_per_batch: int) -> DataFrame:
        """Append newly discovered recordings to the file log at ``log_path`` and return the log as a stream.

        New files are detected by name only, regardless of their modification time.
        """
        files.make_folder(self.spark, log_path)
        logged_df = self.spark.read.schema(_LISTING_SCHEMA).parquet(
            files.escape_glob(log_path)
        )
        new_files_df = materialize(
            self._listing().join(logged_df, "file_path", "left_anti")
        )
        if num_batches := math.ceil(new_files_df.count() / files_per_batch):
            new_files_df.repartition(num_batches, "file_path").write.parquet(
                log_path, mode="append"
            )
        return (
            self.spark.readStream.schema(_LISTING_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(files.escape_glob(log_path))
        )

    def _listing(self) -> DataFrame:
        uri_df = self.spark.range(1, numPartitions=1).select(
            lit(files.to_arrow_uri(self.spark, self.path)).alias("uri")
        )
        names_df = uri_df.mapInArrow(_list_folders, "name string, length bigint")
        paths_df = names_df.select(
            concat(lit(self.selection.prefix), "name").alias("file_path"), "length"
        )
        return paths_df.filter(self.selection.includes(col("file_path"))).hint(
            "rebalance", "file_path"
        )


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for entry in _iter_files(uri)
    )
    while chunk := list(itertools.islice(entries, _NAMES_PER_BATCH)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), ["name", "length"])


def _iter_files(uri: str) -> Iterator[tuple[str, int]]:
    """Yield each file's name and size, non-recursively. Local or mounted directories are listed lazily."""
    file_system, folder = FileSystem.from_uri(uri)
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(os.fsencode(folder)) as entries:
            yield from (
                (entry.name.decode(errors="replace"), entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )
    else:
        yield from (
            (info.base_name, info.size)
            for info in file_system.get_file_info(FileSelector(folder))
            if info.is_file
        )


def _read_files(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)

    def read_bytes(file_path: str) -> bytes:
        try:
            with file_system.open_input_file(f"{root}/{file_path}") as file:
                return file.read()
        except FileNotFoundError:
            return b""

    paths, contents = [], []
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        paths.append(path)
        contents.append(read_bytes(path))
        if (
            len(paths) == _FILES_PER_BATCH
            or sum(map(len, contents)) >= _BYTES_PER_BATCH
        ):
            yield pa.record_batch({"file_path": paths, "content": contents})
            paths, contents = [], []
    if paths:
        yield pa.record_batch({"file_path": paths, "content": contents})
