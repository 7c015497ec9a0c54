"""Timestamp parsing and arithmetic, in a session time zone where 02:30 on 12 March 2023 falls in a DST gap."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_dataframe
from tests.compare import assert_same_rows
from wayfold.functions import clock

pytestmark = pytest.mark.usefixtures("as_if_large")

DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)
VALID_TIMESTAMPS = {
    "2023-03-12T02:30:00Z": (DST_GAP_TIME, 0),
    "  2023-03-12 02:30:00 ": (DST_GAP_TIME, None),
    "2023-03-12T02:30:00-00:30": (DST_GAP_TIME, -30),
    "2023-03-12T02:30:00.999999999+05:45": (
        DST_GAP_TIME.replace(microsecond=999_999),
        345,
    ),
    "2024-02-29T00:00:00.5": (datetime(2024, 2, 29, microsecond=500_000), None),
    "9999-12-31T23:59:59Z": (datetime(9999, 12, 31, 23, 59, 59), 0),
}
INVALID_TIMESTAMPS = [
    None,
    "2023-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2023-3-12T02:30:00Z",
    "2023-03-12T02:30Z",
    "2023-03-12  02:30:00",
    "\t2023-03-12T02:30:00",
    "2023-03-12T02:30:00+0100",
]


def test_parses_wall_clock_time_and_utc_offset(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS, (None, None))
    input_df = make_dataframe(spark, [(text,) for text in expected], "text string")
    parsed_df = input_df.select(
        "text",
        clock.parse_timestamp(input_df.text),
        clock.parse_offset_minutes(input_df.text),
    )
    assert_same_rows(parsed_df, [(text, *values) for text, values in expected.items()])


def test_arithmetic_ignores_session_time_zone(spark):
    start = clock.timestamp_literal("2023-03-12 01:30:00.000001")
    end = clock.timestamp_literal("2023-03-12 02:30:59")
    result_df = spark.range(1).select(
        clock.micros_between(start, end),
        clock.floor_time(end, clock.MINUTE),
        clock.hour_of_day(end),
        clock.weekday_name(end),
        clock.local_time(end, lit("Asia/Kolkata")),
    )
    assert_same_rows(
        result_df,
        [(3_658_999_999, DST_GAP_TIME, 2, "Sunday", datetime(2023, 3, 12, 8, 0, 59))],
    )
