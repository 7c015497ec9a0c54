"""Tests for every catalog query: executed plans, parity with reference SQL where available, and empty inputs.

On small tables, query time is dominated by single-threaded planning. The selected checks are therefore
submitted together to a thread pool, each with its own session, and each test only waits for its result.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows, collect_rows
from tests.conftest import LARGE_SCALE_CONF
from tests.executions import plans_run
from wayfold.queries import catalog, plain_sql
from wayfold.scratch import new_scratch_path
from wayfold.session import session_settings

QUERIES = catalog()

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"


def sample_tables(spark, folder: str, name: str) -> None:
    with plans_run(spark) as plans:
        result_df = QUERIES[name](spark, folder)
        if name in plain_sql.list_sql_queries():
            assert_matches_reference_sql(result_df, folder, name)
        else:
            assert result_df.collect()
    assert plans and not re.search(UNSCALABLE_PLAN_PATTERN, "".join(plans))


def edge_cases_as_if_large(spark, folder: str, name: str) -> None:
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_reference_sql(QUERIES[name](spark, folder), folder, name)


def empty_tables(spark, folder: str, name: str) -> None:
    assert len(QUERIES[name](spark, folder).collect()) == (
        3 if name == "trip_summary" else 0
    )


def twice_into_one_output(spark, folder: str, name: str) -> None:
    output_path = new_scratch_path(spark, "output")
    first_run, second_run = (
        collect_rows(QUERIES[name](spark, folder, output=output_path)) for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


CHECKS = [
    *(
        (twice_into_one_output, name)
        for name, query in QUERIES.items()
        if "output" in signature(query).parameters
    ),
    *((check, name) for check in (sample_tables, empty_tables) for name in QUERIES),
    *((edge_cases_as_if_large, name) for name in plain_sql.list_sql_queries()),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir, empty_dir):
    input_dirs = {sample_tables: data_dir, empty_tables: empty_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (check, name): pool.submit(
            check, spark.newSession(), input_dirs.get(check, awkward_dir), name
        )
        for check, name in (
            (params["check"], params["name"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("check, name", CHECKS)
def test_query(outcomes, check, name):
    outcomes[check, name].result()
