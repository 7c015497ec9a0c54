"""Tests that block-wise operators match a single window per trip, regardless of block boundaries."""

from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import make_dataframe
from tests.compare import assert_same_rows
from wayfold import settings
from wayfold.operators import blocks
from wayfold.operators.reducers import (
    Measure,
    count_where,
    first_known,
    first_value,
    last_value,
)
from wayfold.session import session_settings

SCHEMA = "trip string, segment bigint, step bigint, value bigint"

keys = st.tuples(
    st.sampled_from("ab"), st.sampled_from([0, 1, 4, 9, 2**40]), st.integers(0, 17)
)
tables = st.dictionaries(
    keys, st.none() | st.integers(0, 2), min_size=40, max_size=120
).map(lambda values: [(*key, value) for key, value in values.items()])

pytestmark = pytest.mark.usefixtures("as_if_large")


def group_rows_by_trip(rows) -> list[list[tuple]]:
    return [list(trip) for _, trip in groupby(sorted(rows), key=lambda row: row[0])]


def make_df_with_duplicates(spark, rows):
    return make_dataframe(spark, rows + rows[::3] + rows[::7], SCHEMA)


@given(rows=tables)
def test_with_neighbours(spark, rows):
    expected = []
    for trip in group_rows_by_trip(rows):
        values = [None, *(row[3] for row in trip), None]
        expected += [(*row, values[i], values[i + 2]) for i, row in enumerate(trip)]
    assert_same_rows(
        blocks.drop_block_key(
            blocks.with_neighbours(make_df_with_duplicates(spark, rows), ["value"])
        ),
        expected,
    )


@pytest.mark.parametrize("within, key_length", [("trip", 1), ("segment", 2)])
@given(rows=tables)
def test_with_previous(spark, within, key_length, rows):
    expected = [
        (*row, previous[3] if previous[:key_length] == row[:key_length] else None)
        for previous, row in pairwise([(), *sorted(rows)])
    ]
    assert_same_rows(
        blocks.drop_block_key(
            blocks.with_previous(
                make_df_with_duplicates(spark, rows), ["value"], within
            )
        ),
        expected,
    )


@given(rows=tables)
def test_forward_fill(spark, rows):
    def fill(previous, row):
        return row if row[3] is not None else (*row[:3], previous[3])

    expected = [
        row for trip in group_rows_by_trip(rows) for row in accumulate(trip, fill)
    ]
    assert_same_rows(
        blocks.drop_block_key(
            blocks.forward_fill(make_df_with_duplicates(spark, rows), ["value"])
        ),
        expected,
    )


@given(rows=tables)
def test_with_sequence(spark, rows):
    expected = [
        (*row, i) for trip in group_rows_by_trip(rows) for i, row in enumerate(trip)
    ]
    assert_same_rows(
        blocks.drop_block_key(
            blocks.with_sequence(make_df_with_duplicates(spark, rows))
        ),
        expected,
    )


@pytest.mark.parametrize("skip_nulls", [False, True])
@given(rows=tables)
def test_aggregate_trips(spark, skip_nulls, rows):
    expected = []
    for trip in group_rows_by_trip(rows):
        values = [row[3] for row in trip]
        non_null_values = [value for value in values if value is not None]
        legs = [
            3 * a + b
            for a, b in pairwise(non_null_values if skip_nulls else values)
            if None not in (a, b)
        ]
        first = next(iter(non_null_values), None)
        expected.append(
            (
                trip[0][0],
                len(trip),
                first,
                values[-1],
                sum(legs),
                max(legs, default=None),
            )
        )

    value = col("value")
    leg = 3 * col("previous_value") + col("value")
    measures = {
        "points": count_where(),
        "first": Measure(first_known, value),
        "last": Measure(last_value, value),
    }
    aggregated_df = blocks.aggregate_trips(
        make_df_with_duplicates(spark, rows),
        measures,
        ["value"],
        {"sum": leg},
        {"most": leg},
        skip_nulls=skip_nulls,
    )
    assert_same_rows(aggregated_df, expected)


@given(rows=tables)
def test_collapse_runs(spark, rows):
    flagged_rows, expected = [], []
    for trip in group_rows_by_trip(rows):
        for run_index, (value, run) in enumerate(groupby(trip, key=lambda row: row[3])):
            first, *others = run
            flagged_rows += [(*first, True), *((*row, False) for row in others)]
            expected.append(
                (first[0], run_index, first[1], first[2], 1 + len(others), value)
            )

    points_df = make_dataframe(spark, flagged_rows, f"{SCHEMA}, starts boolean")
    args = points_df, col("starts"), {"value": Measure(first_value, col("value"))}
    assert_same_rows(blocks.collapse_runs(*args), expected)
    multi_point_runs = [(trip, *rest) for trip, _, *rest in expected if rest[2] > 1]
    assert_same_rows(
        blocks.collapse_runs(*args, skip_single_points=True).drop("run"),
        multi_point_runs,
    )


def test_large_segment_is_distributed_across_all_partitions(spark):
    points_df = spark.range(60_000).selectExpr(
        "'hot' AS trip", "0 AS segment", "id AS step", "id"
    )
    with session_settings(
        spark, {settings.BLOCK_BITS: 8, "spark.sql.shuffle.partitions": 6}
    ):
        partition_sizes = (
            blocks.with_previous(points_df, ["id"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) == 6 and max(size for _, size in partition_sizes) < 15_000
    )


def test_deduplicates_before_block_partitioning_only_when_skewed(spark):
    points_df = spark.range(90_000).selectExpr(
        "'t' AS trip", "0 AS segment", "least(id, 59999) AS step"
    )
    with session_settings(spark, {settings.BLOCK_BITS: 12}):
        assert blocks.deduplicate_if_skewed(points_df).count() == 60_000
        unskewed_df = points_df.filter("step < 59999")
        assert blocks.deduplicate_if_skewed(unskewed_df) is unskewed_df
