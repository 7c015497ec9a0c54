"""Aggregate functions that can merge their own partial results.

A reducer takes a value column and an ordering column. It returns the same result for a trip's points
as for the partial aggregates of consecutive blocks, which allows multi-stage aggregation.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, when

Reducer = Callable[[Column, Column], Column]


class Measure(NamedTuple):
    """A per-point expression and the reducer that aggregates it."""

    reducer: Reducer
    value: Column


def total(value: Column, order: Column) -> Column:
    """Return the sum of the non-null values."""
    return F.sum(value)


def lowest(value: Column, order: Column) -> Column:
    """Return the minimum non-null value."""
    return F.min(value)


def highest(value: Column, order: Column) -> Column:
    """Return the maximum non-null value."""
    return F.max(value)


def first_value(value: Column, order: Column) -> Column:
    """Return the first row's value, even if it is null."""
    return min_by(value, order)


def last_value(value: Column, order: Column) -> Column:
    """Return the last row's value, even if it is null."""
    return max_by(value, order)


def first_known(value: Column, order: Column) -> Column:
    """Return the first non-null value."""
    return min_by(value, when(value.isNotNull(), order))


def last_known(value: Column, order: Column) -> Column:
    """Return the last non-null value."""
    return max_by(value, when(value.isNotNull(), order))


def count_where(condition: Column | bool = True) -> Measure:
    """Return a measure that counts the points matching ``condition``."""
    return Measure(total, when(lit(condition), 1).otherwise(0))
