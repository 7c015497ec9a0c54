"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import re
from contextlib import AbstractContextManager
from urllib.parse import quote

from pyspark.sql import SparkSession

from wayfold.session import session_settings


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit the listing of explicit file paths to one task per core, instead of one task per file."""
    parallelism = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that PyArrow can open inside a task."""
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)), safe="/:@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the entry names directly under ``path``, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's files (non-recursive)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sum(
        status.getLen() for status in fs.listStatus(hadoop_path) if status.isFile()
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
