"""General-purpose DataFrame operators."""

import math
import random
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql.functions import desc

from tests.builders import at, make_dataframe, make_track
from tests.compare import assert_same_rows
from wayfold.operators import frames, resample
from wayfold.operators.medians import exact_medians
from wayfold.plans.batches import split_into_batches


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = frames.with_position(spark.range(1000), [desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])


def test_only_positive_infinity_is_replaced(spark):
    df = make_dataframe(
        spark,
        [(value, "inf") for value in (math.inf, -math.inf, math.nan, None, 2.0)],
        "x double, y string",
    )
    assert_same_rows(
        frames.replace_infinity(df),
        [(value, "inf") for value in (0.0, -math.inf, math.nan, None, 2.0)],
    )


def test_drop_incomplete_removes_null_and_nan_but_keeps_zero_and_empty_string(spark):
    df = make_dataframe(
        spark,
        [(0.0, ""), (math.nan, "a"), (None, "b"), (1.0, None)],
        "x double, y string",
    )
    assert_same_rows(frames.drop_incomplete(df), [(0.0, "")])


def test_medians_are_exact_for_any_group_size_and_distribution(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "large and even": [rng.lognormvariate(0, 3) for _ in range(120_000)],
        "large and odd": [1 + rng.random() * 1e-9 for _ in range(50_001)],
        "two values": [0.0] * 30_000 + [10.0] * 30_000,
        "single": [-4.0],
        None: [1.0, 2.0, 4.0, 100.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ] + [("unknown", None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    medians_df = exact_medians(
        make_dataframe(spark, rows, "name string, value double"),
        ["name"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_resampling_supports_grouping_by_trip(spark):
    rows = make_track("a", [(0, 1, 9, 5), (59, 2, 8, None)]) + make_track(
        "b", [(1, 7, 7, 7), (62 * 86400, 3, 3, None)]
    )
    points_df = make_dataframe(spark, rows)
    by_minute_df = resample.minute_maxima(points_df, by=["trip"])
    assert_same_rows(
        by_minute_df, [("a", at(0), 1, 2.0, 9.0, 5.0), ("b", at(0), 0, 7.0, 7.0, 7.0)]
    )
    march = date(2023, 3, 31)
    april = date(2023, 4, 30)
    may = date(2023, 5, 31)
    by_month_df = resample.month_minima(points_df, ["latitude"], by=["trip"])
    assert_same_rows(
        by_month_df,
        [("a", march, 1.0), ("b", march, 7.0), ("b", april, None), ("b", may, 3.0)],
    )


def test_pre_epoch_timestamps_are_floored_to_the_minute(spark):
    points_df = make_dataframe(
        spark,
        make_track("old", [(59.5, 1, 1, 1)], start=datetime(1969, 12, 31, 23, 59)),
    )
    assert resample.minute_maxima(points_df).first().time == datetime(
        1969, 12, 31, 23, 59
    )


@pytest.mark.parametrize("size, batches", [(0, 3), (1, 3), (90, 1), (90, 3)])
def test_batches_contain_each_row_exactly_once_in_order(spark, size, batches):
    ids_by_batch = [
        sorted(row.id for row in batch_df.collect())
        for batch_df in split_into_batches(spark.range(size), "id", batches)
    ]
    assert sum(ids_by_batch, []) == list(range(size))
    assert max(map(len, ids_by_batch)) <= size // batches + 1
