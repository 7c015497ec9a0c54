"""SQL reporting tables, stored in the Spark catalog or in any database with a JDBC driver."""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise, takewhile
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wayfold import settings
from wayfold.scratch import materialize
from wayfold.sources import files
from wayfold.sources.keyed_table import KeyedTable, build_snapshot_sql
from wayfold.sources.layers import SUCCESS_MARKER_OPTIONS


class SqlTables(Protocol):
    """Interface for publishing and reading tables by name."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def replace_trips(self, name: str, trips_df: DataFrame, df: DataFrame) -> None:
        """Delete the trips in ``trips_df`` and insert ``df`` as one atomic, idempotent operation."""

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists and can be read."""


def open_tables(
    spark: SparkSession, folder: str, database: str | None = None
) -> SqlTables:
    """Return JDBC tables if the session has a JDBC URL, otherwise catalog tables stored in ``folder``."""
    url = settings.get_jdbc_url(spark)
    if url:
        return JdbcTables(
            spark, url, connections=settings.get_jdbc_connection_count(spark)
        )
    return CatalogTables(spark, folder, database)


class CatalogTables:
    """Parquet tables in one Spark catalog database, whose name is derived from ``folder`` by default.

    After ``replace_trips``, a table is registered as a view over a ``KeyedTable``.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = (
            database
            or f"wayfold_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :folder",
            {"folder": self.folder},
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{name}`"

    def replace(self, name: str, df: DataFrame) -> None:
        self._unregister(name)
        writer = df.write.options(path=self._path(name), **SUCCESS_MARKER_OPTIONS)
        writer.saveAsTable(self.sql_name(name), format="parquet", mode="overwrite")

    def replace_trips(self, name: str, trips_df: DataFrame, df: DataFrame) -> None:
        table = KeyedTable(
            self.spark, self._path(name), df.schema.toNullable().toDDL(), ["trip"]
        )
        table.upsert(df, replacing=trips_df)
        if self._kind(name) == "TABLE":
            self._unregister(name)
        self._register_view(name)

    def read(self, name: str) -> DataFrame:
        self._register_stored(name)
        return self.spark.table(self.sql_name(name))

    def exists(self, name: str) -> bool:
        self._register_stored(name)
        return self._kind(name) is not None and files.exists(
            self.spark, self._path(name)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _kind(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(self.sql_name(name)):
            return None
        return (
            "VIEW"
            if self.spark.catalog.getTable(self.sql_name(name)).tableType == "VIEW"
            else "TABLE"
        )

    def _unregister(self, name: str) -> None:
        """Drop the table or view from the catalog. Tables are external, so their files are preserved."""
        if table_type := self._kind(name):
            self.spark.sql(f"DROP {table_type} {self.sql_name(name)}")

    def _register_stored(self, name: str) -> None:
        """Register files written by an earlier session, since the catalog doesn't persist without a metastore."""
        if self._kind(name):
            return
        if files.exists(self.spark, f"{self._path(name)}/_log"):
            self._register_view(name)
        elif files.exists(self.spark, f"{self._path(name)}/_SUCCESS"):
            self.spark.catalog.createTable(
                self.sql_name(name), self._path(name), "parquet"
            )

    def _register_view(self, name: str) -> None:
        if query := build_snapshot_sql(self.spark, self._path(name), ["trip"]):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")


class JdbcTables:
    """Tables in a JDBC database, which must be reachable from every executor.

    A table with a ``trip`` column is indexed on it, plus ``segment`` and ``step`` if present; these columns
    must not be null. Reads are partitioned into ``connections`` index ranges with equal row counts.
    ``properties``, such as credentials or ``batchsize``, are passed to Spark's JDBC source and the JDBC driver.
    """

    _KEY = ("trip", "segment", "step")
    _TRIP_TYPE = "trip VARCHAR(2048)"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    def replace(self, name: str, df: DataFrame) -> None:
        df = materialize(df)
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if "trip" in df.columns:
            # Strings map to a TEXT or CLOB type by default, which several databases can't compare.
            writer = writer.option("createTableColumnTypes", self._TRIP_TYPE)
        writer.jdbc(self.url, name, mode="overwrite", properties=self.properties)
        # Validate the row count: a task lost just after committing is retried and would insert duplicates.
        with self._transaction() as connection:
            (actual_count,), expected_count = (
                _fetch_first_row(connection, f"SELECT COUNT(*) FROM {name}"),
                df.count(),
            )
            if key_sql := ", ".join(self._key_of(df)):
                index_name = f"key_{uuid.uuid4().hex[:20]}"
                connection.createStatement().executeUpdate(
                    f"CREATE INDEX {index_name} ON {name} ({key_sql})"
                )
        if actual_count != expected_count:
            raise RuntimeError(
                f"Table {name} holds {actual_count} rows instead of {expected_count}; publish it again"
            )

    def replace_trips(self, name: str, trips_df: DataFrame, df: DataFrame) -> None:
        if not self.exists(name):
            self.replace(name, df.limit(0))
        with (
            self._staged(trips_df.select("trip")) as staged_keys,
            self._staged(df) as staged_rows,
            self._transaction() as connection,
        ):
            quote = connection.getMetaData().getIdentifierQuoteString()
            trip_col = f"{quote}trip{quote}"
            statement = connection.createStatement()
            statement.executeUpdate(
                f"DELETE FROM {name} WHERE {trip_col} IN (SELECT {trip_col} FROM {staged_keys})"
            )
            statement.executeUpdate(f"INSERT INTO {name} SELECT * FROM {staged_rows}")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.options(preferTimestampNTZ="true", fetchsize=10_000)
        df = reader.jdbc(self.url, name, properties=self.properties)
        predicates = self._key_ranges(name, self._key_of(df))
        return (
            reader.jdbc(
                self.url, name, predicates=predicates, properties=self.properties
            )
            if predicates
            else df
        )

    def exists(self, name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            case_variants = {name, name.lower(), name.upper()}
            return any(
                metadata.getTables(None, None, variant, None).next()
                for variant in case_variants
            )

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _key_of(self, df: DataFrame) -> list[str]:
        return [
            self._dialect.quoteIdentifier(name)
            for name in takewhile(df.columns.__contains__, self._KEY)
        ]

    def _key_ranges(self, name: str, key_cols: list[str]) -> list[str]:
        """Return predicates that partition the table evenly in the database's sort order, or none if it is too small."""
        key_sql, upper_bounds = ", ".join(key_cols), []
        with self._transaction() as connection:
            (row_count,) = _fetch_first_row(connection, f"SELECT COUNT(*) FROM {name}")
            for partition in (
                range(1, self.connections)
                if key_cols and row_count >= self.connections
                else ()
            ):
                offset_sql = f"OFFSET {partition * row_count // self.connections} ROWS FETCH FIRST 1 ROWS ONLY"
                boundary = _fetch_first_row(
                    connection,
                    f"SELECT {key_sql} FROM {name} ORDER BY {key_sql} {offset_sql}",
                )
                condition = "1 = 0"
                for column, value in zip(
                    reversed(key_cols),
                    map(self._dialect.compileValue, reversed(boundary)),
                ):
                    condition = (
                        f"{column} <= {value} AND ({column} < {value} OR {condition})"
                    )
                upper_bounds.append(condition)
        ranges = pairwise(["1 = 0", *upper_bounds, "1 = 1"]) if upper_bounds else ()
        return [f"NOT ({start}) AND {end}" for start, end in ranges]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        self.replace(staging_table, df)
        try:
            yield staging_table
        finally:
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _fetch_first_row(connection, query: str) -> list:
    result_set = connection.createStatement().executeQuery(query)
    try:
        result_set.next()
        return [
            result_set.getObject(i + 1)
            for i in range(result_set.getMetaData().getColumnCount())
        ]
    finally:
        result_set.close()
