"""Tests for layers, keyed tables, SQL tables, GeoJSON output and the shared scratch directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import awkward
from tests.builders import make_dataframe, in_process_database, make_track
from tests.compare import assert_same_rows
from tests.executions import plans_run, rows_scanned
from wayfold import scratch, settings
from wayfold.session import session_settings
from wayfold.sources import geojson
from wayfold.sources.keyed_table import KeyedTable
from wayfold.sources.layers import Layer
from wayfold.sources.sql_tables import CatalogTables, JdbcTables, open_tables

SCHEMA = "name string, value bigint"


@pytest.fixture(params=["catalog", "jdbc"])
def tables(spark, tmp_path, request):
    if request.param == "jdbc":
        return JdbcTables(spark, in_process_database(), connections=3)
    return CatalogTables(spark, str(tmp_path))


def test_sql_table_overwrite_preserves_schema_and_values(spark, tables, as_if_large):
    assert not tables.exists("points")
    tables.replace("points", make_dataframe(spark, make_track("old", [(0, 1, 1)])))
    tables.replace("points", make_dataframe(spark, awkward.track_points()))
    assert tables.exists("points")
    assert tables.read("points").dtypes == make_dataframe(spark, []).dtypes
    assert_same_rows(tables.read("points"), awkward.track_points())


def test_trips_are_inserted_replaced_and_deleted(spark, tables):
    unchanged = make_track("kept", [(0, 1, 1)])
    updated = make_track("changed", [(5, 3, 3)])
    inserted = make_track("new", [(0, 4, 4)])
    initial_rows = (
        unchanged
        + make_track("changed", [(0, 2, 2), (1, 2, 2)])
        + make_track("deleted", [(0, 1, 1)])
    )
    tables.replace_trips(
        "points",
        make_dataframe(spark, initial_rows),
        make_dataframe(spark, initial_rows),
    )
    affected_trips_df = make_dataframe(
        spark, [("changed",), ("deleted",), ("new",), ("unknown",)], "trip string"
    )
    for _ in range(2):
        tables.replace_trips(
            "points", affected_trips_df, make_dataframe(spark, updated + inserted)
        )
        assert_same_rows(tables.read("points"), unchanged + updated + inserted)
    tables.replace("points", make_dataframe(spark, initial_rows))
    assert_same_rows(tables.read("points"), initial_rows)


def test_jdbc_read_partitions_long_trip_across_all_connections(spark):
    rows = make_track("it's long", [(n, 1, 1) for n in range(38)]) + make_track(
        "short", [(0, 1, 1), (1, 1, 1)]
    )
    with session_settings(
        spark, {settings.JDBC_URL: in_process_database(), settings.JDBC_CONNECTIONS: 4}
    ):
        tables = open_tables(spark, "unused")
    tables.replace("points", make_dataframe(spark, rows))
    assert_same_rows(
        tables.read("points").groupBy(spark_partition_id()).count(),
        [(partition_id, 10) for partition_id in range(4)],
    )


def test_reopened_catalog_finds_existing_tables(spark, tmp_path):
    old_df = make_dataframe(spark, make_track("a", [(0, 1, 1)]))
    new_df = make_dataframe(spark, make_track("a", [(0, 2, 2)]))
    tables = CatalogTables(spark, str(tmp_path))
    tables.replace("plain", old_df)
    tables.replace("updated", old_df)
    tables.replace_trips("updated", new_df, new_df)
    reopened = CatalogTables(spark, str(tmp_path), "later_session")
    assert_same_rows(reopened.read("plain"), old_df)
    assert_same_rows(reopened.read("updated"), new_df)


@pytest.mark.parametrize("limit", [1000, 0])
def test_updated_table_is_shuffled_only_when_changed_trips_exceed_broadcast_threshold(
    spark, tmp_path, limit
):
    unchanged = make_track("kept", [(0, 1, 1)])
    changed = make_track("changed", [(n, 2, 2) for n in range(500)])
    tables = CatalogTables(spark, str(tmp_path))
    with session_settings(
        spark,
        {settings.BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        tables.replace("points", make_dataframe(spark, unchanged + changed[:1]))
        tables.replace_trips(
            "points", make_dataframe(spark, changed), make_dataframe(spark, changed)
        )
        with plans_run(spark) as plans:
            assert_same_rows(tables.read("points"), unchanged + changed)
    assert ("SortMergeJoin" in plans[0], "BroadcastHashJoin" in plans[0]) == (
        limit == 0,
        limit > 0,
    )


def test_session_config_selects_table_backend(spark, tmp_path):
    assert isinstance(open_tables(spark, str(tmp_path)), CatalogTables)
    with session_settings(spark, {settings.JDBC_URL: in_process_database()}):
        assert isinstance(open_tables(spark, str(tmp_path)), JdbcTables)


@pytest.mark.parametrize("base_rows", [1, 5000])
def test_compaction_merges_updates_without_rewriting_large_base(
    spark, tmp_path, base_rows
):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"], max_folders=3)
    updates = [
        {"a": [1, 2], None: [3]},
        {"a": [4], "b": [5]},
        {None: []},
        {"b": [], "c": [6]},
        {"b": [7]},
        {},
    ]
    expected = {name: [0] for name in ["a", *map(str, range(base_rows))]}
    table.replace(make_dataframe(spark, [(name, 0) for name in expected], SCHEMA))
    for update in updates:
        rows = [(name, value) for name, values in update.items() for value in values]
        table.upsert(
            make_dataframe(spark, rows, SCHEMA),
            replacing=make_dataframe(
                spark, [(name,) for name in update], "name string"
            ),
        )
        expected |= update
        assert_same_rows(
            table.read(),
            [(name, value) for name, values in expected.items() for value in values],
        )
    folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(folders) <= 3 and ("table" in folders) == (base_rows > 1)
    assert_same_rows(
        table.read(like=make_dataframe(spark, [("b",), ("0",), ("z",)], "name string")),
        [("b", 7), ("0", 0)],
    )


def test_key_lookup_scans_only_matching_pages(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    table.replace(
        spark.range(300_000).selectExpr("md5(string(id)) AS name", "id AS value")
    )
    table.upsert(
        spark.range(100_000).selectExpr("md5(string(id * 2)) AS name", "-id AS value")
    )
    result_df = table.read(like=spark.range(6, 8).selectExpr("md5(string(id)) AS name"))
    with rows_scanned(spark) as scan_row_counts:
        assert_same_rows(result_df.select("value"), [(-3,), (7,)])
    assert 0 < sum(scan_row_counts) <= 10_000


def test_uncommitted_update_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(make_dataframe(spark, [("a", 1)], SCHEMA))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_df = make_dataframe(
        spark, [("a", 99, False, 2)], f"{SCHEMA}, _removed boolean, _update bigint"
    )
    uncommitted_df.write.options(**no_success_marker).parquet(
        f"{tmp_path}/_log/2-changes"
    )
    table.upsert(make_dataframe(spark, [("b", 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_layer_replace_overwrites_all_partitions(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "layer"), SCHEMA, partition_by=["value"])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        layer.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
        layer.replace(make_dataframe(spark, [("b", 2)], SCHEMA))
    assert layer.is_whole()
    assert_same_rows(layer.read(), [("b", 2)])


def test_features_are_valid_geojson(spark):
    rows = make_track('a "ñ"', [(None, 1e-7, 2), (0.5, 3, -4)]) + make_track(
        "lone", [(None, 5, 6)]
    )
    features = [
        json.loads(text)
        for (text,) in sorted(
            geojson.build_segment_features(make_dataframe(spark, rows)).collect()
        )
    ]
    assert features == [
        {
            "type": "Feature",
            "properties": {
                "trip": 'a "ñ"',
                "segment": 0,
                "start_time": "2023-03-03T10:00:00.5",
            },
            "geometry": {"type": "LineString", "coordinates": [[2, 1e-7], [-4, 3]]},
        },
        {
            "type": "Feature",
            "properties": {"trip": "lone", "segment": 0, "start_time": None},
            "geometry": {"type": "Point", "coordinates": [6, 5]},
        },
    ]


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert scratch.new_scratch_path(session, "job").startswith(f"{tmp_path}/job-")


@pytest.mark.parametrize("rows", [[("a", 1)], []])
def test_load_or_compute_runs_once_and_leaves_failed_run_untouched(
    spark, tmp_path, rows
):
    make_dataframe(spark, [("half", 0)], SCHEMA).write.parquet(f"{tmp_path}/run-1")
    assert_same_rows(
        scratch.load_or_compute(
            spark, str(tmp_path), lambda: make_dataframe(spark, rows, SCHEMA)
        ),
        rows,
    )
    assert_same_rows(scratch.load_or_compute(spark, str(tmp_path), pytest.fail), rows)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["run-1", "run-2"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
