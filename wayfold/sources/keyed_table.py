"""Upserts on plain Parquet."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wayfold.operators.frames import null_safe_join, keep_last, union_by_name
from wayfold.operators.sizing import fits_broadcast, build_key_filter
from wayfold.sources import files
from wayfold.sources.layers import SUCCESS_MARKER_OPTIONS

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _LogEntry(NamedTuple):
    """A log directory covering a range of versions. A range starting at 0 is a full table snapshot."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that supports upserts by key without rewriting other rows.

    Each update is written to a versioned directory under ``_log``, so it is atomic and its cost depends
    only on its own size. Reads merge the latest updates with the base files. Once there are
    ``max_folders`` active log entries, the small ones are compacted. Updates never delete files.
    Concurrent writers are not supported.

    Files are sorted by key and use small pages, so key lookups can skip pages that cannot match.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    max_folders: int = 30

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows matching ``like`` on the key columns it contains.

        Later updates to the table don't affect the result.
        """
        base_path, entries = _resolve_snapshot(self.spark, self.folder)
        if not base_path and not entries:
            return self.spark.createDataFrame([], self.schema).limit(0)
        relations = (
            {"base": self.spark.read.schema(self.schema).parquet(base_path)}
            if base_path
            else {}
        )
        if entries:
            relations["logged"] = self._read_log(entries)
        if like is not None:
            key_filter = build_key_filter(
                like, [key for key in self.keys if key in like.columns]
            )
            relations = {name: key_filter(df) for name, df in relations.items()}
        return self.spark.sql(
            _build_merge_on_read_sql(
                self.keys, **{name: f"{{{name}}}" for name in relations}
            ),
            **relations,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset the log."""
        self._writer(df).mode("overwrite").parquet(self.folder)

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all existing rows whose key appears in ``df`` or ``replacing``."""
        version = 1 + max(
            (entry.last for entry in _list_log_entries(self.spark, self.folder)),
            default=0,
        )
        changes_df = df.withColumn("_removed", lit(False))
        if replacing is not None:
            changes_df = union_by_name(
                changes_df, replacing.select(*self.keys, lit(True).alias("_removed"))
            )
        self._write(
            changes_df.withColumn("_update", lit(version).cast("long")),
            _LogEntry(version, version),
        )
        self._merge_small_folders(version + 1)

    def newer(self, candidates_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return each key's latest candidate by ``order_by``, if it is newer than the stored row or the key is new."""
        stored_df = self.read(like=candidates_df).select(
            *self.keys, struct(*order_by).alias("_stored")
        )
        joined_df = null_safe_join(
            keep_last(candidates_df, self.keys, order_by), stored_df, self.keys, "left"
        )
        return joined_df.filter(
            col("_stored").isNull() | (struct(*order_by) > col("_stored"))
        ).drop("_stored")

    def _merge_small_folders(self, version: int) -> None:
        """Compact the newer half of the log once it reaches ``max_folders`` active entries.

        Older entries are included while they are no larger than the running total, so large ones are rarely rewritten.
        """
        base_path, entries = _resolve_snapshot(self.spark, self.folder)
        if len(entries) < self.max_folders:
            return
        sizes = [files.size(self.spark, self._path(entry)) for entry in entries]
        sizes.append(files.size(self.spark, base_path) if base_path else 0)
        num_to_compact = max(len(entries) // 2, 2)
        while num_to_compact < len(sizes) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        if num_to_compact == len(sizes):
            self._write(self.read(), _LogEntry(version, 0))
        else:
            self._write(
                self._read_log(entries[:num_to_compact]),
                _LogEntry(version, entries[num_to_compact - 1].first),
            )

    def _path(self, entry: _LogEntry) -> str:
        return f"{self.folder}/_log/{entry.name}"

    def _read_log(self, entries: Sequence[_LogEntry]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed boolean, _update bigint"
        )
        return reader.parquet(*map(self._path, entries))

    def _write(self, df: DataFrame, entry: _LogEntry) -> None:
        self._writer(df).parquet(self._path(entry))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Sorting by the row hash as well lets a skewed key spread across multiple files.
        return df.orderBy(*self.keys, F.hash(*df.columns)).write.options(
            **SUCCESS_MARKER_OPTIONS, **_SMALL_PAGE_OPTIONS
        )


def build_snapshot_sql(
    spark: SparkSession, table_path: str, keys: Sequence[str]
) -> str | None:
    """Build a self-contained snapshot query for the ``KeyedTable`` at ``table_path``, or None if it was never written.

    Spark would estimate the size of the updated keys from their full rows and shuffle the entire base for the
    anti join. To avoid this, the keys are measured once here and given a broadcast hint if they are small enough.
    """
    base_path, entries = _resolve_snapshot(spark, table_path)
    entry_names = ",".join(entry.name for entry in entries)
    paths = {
        "base": base_path,
        "logged": entries and f"{table_path}/_log/{{{entry_names}}}",
    }
    relations = {name: f"parquet.`{path}`" for name, path in paths.items() if path}
    broadcast_keys = bool(entries) and fits_broadcast(
        spark.read.parquet(paths["logged"]).select(*keys).distinct()
    )
    return (
        _build_merge_on_read_sql(keys, broadcast_keys, **relations)
        if relations
        else None
    )


def _build_merge_on_read_sql(
    keys: Sequence[str],
    broadcast_keys: bool = False,
    base: str | None = None,
    logged: str | None = None,
) -> str:
    if not logged:
        return f"SELECT * FROM {base}"
    key_list = ", ".join(f"`{key}`" for key in keys)
    join_condition = " AND ".join(f"kept.`{key}` <=> latest.`{key}`" for key in keys)
    hint = "/*+ BROADCAST(latest) */" if broadcast_keys else ""
    unchanged_rows_sql = (
        f"SELECT {hint} * FROM {base} AS kept LEFT ANTI JOIN latest ON {join_condition} UNION ALL"
        if base
        else ""
    )
    return f"""
        WITH latest AS (SELECT {key_list}, max(_update) AS _latest FROM {logged} GROUP BY {key_list})
        {unchanged_rows_sql}
        SELECT {hint} * EXCEPT (_removed, _update)
        FROM {logged} AS kept LEFT ANTI JOIN latest ON {join_condition} AND _latest > _update
        WHERE NOT _removed
    """


def _list_log_entries(spark: SparkSession, table_path: str) -> list[_LogEntry]:
    """List all log entries, including uncommitted ones, newest first."""
    matches = (
        re.fullmatch(r"(\d+)-(\d+)", name)
        for name in files.list_folder(spark, f"{table_path}/_log")
    )
    return sorted(
        (_LogEntry(int(match[2]), int(match[1])) for match in matches if match),
        reverse=True,
    )


def _resolve_snapshot(
    spark: SparkSession, table_path: str
) -> tuple[str | None, list[_LogEntry]]:
    """Return the base path, if any, and the active log entries committed after it, newest first."""
    entries = []
    for entry in _list_log_entries(spark, table_path):
        entry_path = f"{table_path}/_log/{entry.name}"
        is_compacted = entries and entry.last >= entries[-1].first
        if not is_compacted and files.exists(spark, f"{entry_path}/_SUCCESS"):
            if entry.first == 0:
                return entry_path, entries
            entries.append(entry)
    return (
        table_path if files.exists(spark, f"{table_path}/_SUCCESS") else None
    ), entries
