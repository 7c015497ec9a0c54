"""Helpers for running NumPy code over Arrow batches, in slices that fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wayfold.llm.arrays import changes, prefix_sums

SLICE_BYTES = 1 << 18
ROW_BYTES = 64


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> list[slice]:
    """Split a column at row boundaries into slices of about ``size`` bytes."""
    byte_offsets = prefix_sums(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )[:-1]
    starts = np.flatnonzero(changes(byte_offsets // size)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def make_text_udf(
    func: Callable, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any additional columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[span] for column in columns))
            for span in slice_by_bytes(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], output_ddl: str, size: int
) -> DataFrame:
    """Apply ``func`` to batches of up to ``size`` rows. It must return the ``output_ddl`` columns keyed by name."""
    schema = arrow_schema(output_ddl)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                yield pa.RecordBatch.from_pydict(func(batch.slice(start, size)), schema)

    return df.mapInArrow(apply, output_ddl)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
    size: int = 1024,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for inherently sequential processing."""
    schema = arrow_schema(output_ddl)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), size):
                yield from zip(
                    *map(_to_python_values, batch.slice(start, size).columns)
                )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while chunk := [row for _, row in zip(range(size), results)]:
            yield pa.RecordBatch.from_pydict(
                dict(zip(schema.names, zip(*chunk))), schema
            )

    return df.mapInArrow(apply, output_ddl)


def _to_python_values(column: pa.Array) -> list:
    """Convert to Python values, with lists as NumPy arrays. The NumPy path is faster but turns numeric nulls to NaN."""
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
