"""Builders for small test inputs. All recordings, places and geocoder responses in the tests are synthetic."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.sources.tables import SCHEMAS, table_path

START = datetime(2023, 3, 3, 10)


def at(seconds: float | None, start: datetime = START) -> datetime | None:
    """Return the timestamp ``seconds`` after ``start``, or None if ``seconds`` is None."""
    return None if seconds is None else start + timedelta(seconds=seconds)


def make_track(
    trip: str, fixes: Iterable[Sequence], segment: int = 0, start: datetime = START
) -> list[tuple]:
    """Build ``track_points`` rows from ``(seconds, latitude, longitude[, elevation])`` tuples."""
    rows = []
    for step, (seconds, latitude, longitude, *rest) in enumerate(fixes):
        elevation = float(rest[0]) if rest and rest[0] is not None else None
        rows.append(
            (
                trip,
                segment,
                step,
                at(seconds, start),
                float(latitude),
                float(longitude),
                elevation,
            )
        )
    return rows


def make_place(
    place_id: int,
    latitude: float | None,
    longitude: float | None,
    **attributes: str | None,
) -> tuple:
    """Build a row for the ``places`` table."""
    fields = (
        "country",
        "state",
        "city",
        "town",
        "suburb",
        "neighbourhood",
        "postcode",
        "time_zone",
    )
    return (place_id, latitude, longitude, *(attributes.get(field) for field in fields))


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "track_points"
) -> DataFrame:
    """Build a DataFrame from rows, resolving ``schema`` as in ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the named input tables to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, table_name), table_path(str(folder), table_name)
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as tuples, with columns in schema order."""
    table = pq.read_table(
        table_path(data_dir, table_name),
        columns=StructType.fromDDL(SCHEMAS[table_name]).names,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_gpx(*segments: Iterable[Sequence]) -> str:
    """Build a single-track GPX document from segments of ``(seconds, latitude, longitude)`` tuples."""

    def format_point(seconds: float, latitude: float, longitude: float) -> str:
        return f'<trkpt lat="{latitude}" lon="{longitude}"><ele>7</ele><time>{at(seconds).isoformat()}Z</time></trkpt>'

    body = "".join(
        f"<trkseg>{''.join(format_point(*fix) for fix in fixes)}</trkseg>"
        for fixes in segments
    )
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="1.1"><trk>{body}</trk></gpx>\n'


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write each file's content to its relative path under ``root`` and return the root path."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def in_process_database() -> str:
    """Return a JDBC URL for a new in-memory database. Derby ships with Spark and needs no server or port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
