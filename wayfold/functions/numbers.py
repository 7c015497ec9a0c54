"""Column expressions for parsing numbers and computing speeds without dividing by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Possessive quantifiers prevent backtracking, so a failed match on a long digit string takes linear time.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: Column) -> Column:
    """Return whether a double is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal, or return null. A plain cast would also accept ``1d`` and ``0x1p3``."""
    value = text.try_cast("double")
    return when(text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z") & is_finite(value), value)


def average_speed(km: Column, minutes: Column) -> Column:
    """Compute speed in km/h. For a zero-minute trip, return 0 if the distance is positive and null otherwise."""
    return when(minutes != 0, km / (minutes / 60)).when((minutes == 0) & (km > 0), 0.0)


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Compute speed in km/h, or return null if ``seconds`` is not positive."""
    return when(seconds > 0, km / (seconds / 3600))
