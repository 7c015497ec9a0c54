"""Helpers for comparing Spark results against DuckDB and Python reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wayfold.queries import plain_sql
from wayfold.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[][]": "array<array<double>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts."""
    cursor = connect(data_dir).execute(plain_sql.load_sql(query_name))
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the DuckDB result of ``sql``."""
    cursor = connect(data_dir).execute(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
    ]
    assert_same_rows(df, cursor.fetchall())


def assert_matches_reference_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Run ``assert_matches_sql`` against the named reference query."""
    assert_matches_sql(df, data_dir, plain_sql.load_sql(query_name))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with 1e-8 relative or 1e-9 absolute tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error doesn't misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
