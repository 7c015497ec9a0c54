"""Task count, not task size, must scale with the input, even when few shuffle partitions are configured."""

import pytest

from tests.builders import make_place, make_track, write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.executions import rows_per_task
from wayfold import settings
from wayfold.queries import catalog
from wayfold.session import session_settings

TRIPS, STEPS = 150, 200


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = []
    for trip in range(TRIPS):
        fixes = [
            (trip * 1000 + n, 1 + n / 20_000 + trip * 1e-8, 1.0001 + n * trip * 1e-10)
            for n in range(STEPS)
        ]
        rows += make_track(f"{trip}", fixes)
    places = [make_place(1, 1.0, 1.0, city="Elm"), make_place(2, 1.01, 1.0, town="Oak")]
    return write_tables(
        tmp_path_factory.mktemp("tables") / "one street",
        track_points=rows,
        places=places,
    )


def assert_runs_in_small_tasks(spark, folder: str, query_name: str) -> None:
    query = catalog()[query_name]
    parallelism = spark.sparkContext.defaultParallelism
    small_task_conf = {
        settings.TASK_ROWS: TRIPS * STEPS // max(2 * parallelism, 16),
        "spark.sql.shuffle.partitions": 1,
    }
    with session_settings(spark, small_task_conf), rows_per_task(
        spark
    ) as task_row_counts:
        result = collect_rows(query(spark, folder))
    assert 0 < max(task_row_counts) < TRIPS * STEPS / 3
    assert_same_rows(result, collect_rows(query(spark, folder)))


def test_street_inference_runs_in_small_tasks(spark, folder):
    assert_runs_in_small_tasks(spark, folder, "infer_street_network")


def test_city_visits_are_computed_in_small_tasks(spark, folder):
    assert_runs_in_small_tasks(spark, folder, "city_visits")


def test_point_table_is_built_in_small_tasks(spark, folder):
    assert_runs_in_small_tasks(spark, folder, "point_features")
