"""Timestamp parsing and arithmetic.

Every timestamp in the library is a ``timestamp_ntz``. Several Spark functions (``timestampdiff``,
``date_trunc``, ``date_format``) convert these values through the session time zone and shift them
around daylight saving time (DST) transitions, so the functions here use interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    datediff,
    expr,
    floor,
    get,
    hour,
    lit,
    regexp_extract,
    replace,
    rint,
    sequence,
    substring_index,
    transform,
    weekday,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,9}})?)(Z|[+-]\d{{2}}:\d{{2}})? *\z"

# Patterns that must match the entire string. The first capture group of each is the timestamp.
STRICT_FORMATS = {
    "fraction_utc": rf"({_DATE_PATTERN} {_TIME_PATTERN}\.\d{{1,6}})\+00:00",
    "plain": rf"({_DATE_PATTERN} {_TIME_PATTERN})",
}


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-style timestamp, returning null if invalid. Any UTC offset is dropped, not applied."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_offset_minutes(text: Column) -> Column:
    """Return the UTC offset in minutes of a string that ``parse_timestamp`` accepts: 0 for ``Z``, null if absent."""
    offset = replace(
        regexp_extract(text, _TIMESTAMP_PATTERN, 2), lit("Z"), lit("+00:00")
    )
    sign = when(offset.startswith("-"), -1).otherwise(1)
    minutes = offset.substr(2, 2).try_cast("long") * 60 + offset.substr(5, 2).try_cast(
        "long"
    )
    return when(parse_timestamp(text).isNotNull(), sign * minutes)


def parse_strict_timestamp(text: Column, pattern: str) -> Column:
    """Parse the first capture group of ``pattern`` as a timestamp. Return null unless the entire string matches."""
    return regexp_extract(text, rf"\A(?:{pattern})\z", 1).try_cast("timestamp_ntz")


def truncate_to_seconds(text: Column) -> Column:
    """Truncate a timestamp string at its first ``+`` or ``.``."""
    return substring_index(substring_index(text, "+", 1), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed, fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as an exact number of microseconds."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole minutes, rounding half to even."""
    return rint(seconds_between(start, end) / MINUTE).cast("long")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp + expr("INTERVAL '1' SECOND") * seconds


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``'2023-04-01'`` or ``'2023-04-01 08:30:00'``."""
    return lit(text).cast("timestamp_ntz")


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing ``timestamp``. Slots are aligned to midnight."""
    return floor(
        (timestamp - timestamp_literal("0001-01-01")).cast("long") / slot_seconds
    )


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a ``time_slot``."""
    return add_seconds(timestamp_literal("0001-01-01"), slot * slot_seconds)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    return slot_start(time_slot(timestamp, seconds), seconds)


def local_time(timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to local time in the IANA ``time_zone``."""
    return convert_timezone(lit("UTC"), time_zone, timestamp)


def weekday_name(timestamp: Column) -> Column:
    """Return the weekday name, from ``'Monday'`` to ``'Sunday'``."""
    return get(lit(list(WEEKDAYS)), weekday(timestamp.cast("date")))


def hour_of_day(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp).cast("long")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda days: date_add(start, days)
    )
