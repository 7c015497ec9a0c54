"""Tests for the physical plan properties that performance on large tables depends on."""

import re

import pytest

from tests.executions import plans_run
from wayfold import settings
from wayfold.analytics.quality import group_duplicate_trips
from wayfold.models import detours
from wayfold.operators.trips import point_features
from wayfold.queries import catalog, points, trips
from wayfold.queries.inputs import load_place_index, track_points
from wayfold.queries.recordings import parse_gpx_documents
from wayfold.session import session_settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan):
    assert "EqualTo(trip," in plan(points.filter_trip(spark, data_dir))
    assert re.search(
        r"GreaterThanOrEqual\(time,.*LessThan\(time,",
        plan(points.filter_day(spark, data_dir)),
    )
    assert "IsNotNull(elevation)" in plan(points.drop_incomplete(spark, data_dir))


def test_trip_metrics_use_single_scan_with_column_pruning(spark, data_dir, plan):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan(trips.trip_metrics(spark, data_dir))
    )
    assert "elevation" not in read_schema


def test_trip_endpoints_are_found_without_sorting(spark, data_dir, plan):
    plan_text = plan(trips.elapsed_exact(spark, data_dir))
    assert "Sort" not in plan_text and "latitude" not in plan_text


def test_each_document_is_parsed_once(spark, data_dir, plan):
    assert (
        plan(parse_gpx_documents(spark, data_dir).filter("elevation > 0")).count(
            "from_xml"
        )
        == 1
    )


def test_places_above_threshold_are_not_broadcast(spark, data_dir, as_if_large, plan):
    assert "Broadcast" not in plan(
        load_place_index(spark, data_dir).locate(track_points(spark, data_dir))
    )


@pytest.fixture
def splitting_small_partitions(spark, as_if_large):
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{key}": "10k" for key in conf_keys}
    ):
        yield


def test_large_duplicate_group_uses_skew_join(spark, splitting_small_partitions, plan):
    trips_df = spark.range(50_000).selectExpr(
        "string(id) AS trip", "if(id % 50 = 0, id, 1) AS fingerprint"
    )
    grouped_df = group_duplicate_trips(trips_df)
    assert max(row.copies for row in grouped_df.collect()) == 49_000
    assert "skew=true" in plan(grouped_df)


def test_place_with_many_points_uses_skew_join(
    spark, data_dir, splitting_small_partitions, plan
):
    skewed_df = spark.range(50_000).selectExpr(
        "id", "3.41D + id * 1e-13 AS latitude", "-71.85D AS longitude"
    )
    located_df = load_place_index(spark, data_dir).locate(skewed_df, ["place_id"])
    assert len({row.place_id for row in located_df.collect()}) == 1
    assert plan(located_df).count("skew=true") == 2


def test_cell_shared_by_most_trips_uses_skew_join(
    spark, splitting_small_partitions, plan
):
    members_df = spark.range(50_000).selectExpr(
        "string(id) AS trip", "'all' AS group", "49999 AS peers"
    )
    cells_df = spark.range(50_000).selectExpr(
        "string(id) AS trip", "if(id % 50 = 0, id, 1) AS cell"
    )
    shares_df = detours._off_route_shares(members_df, cells_df)
    assert sum(row.off_route_share for row in shares_df.collect()) == 1000
    assert "skew=true" in plan(shares_df)


def test_day_timeline_pushes_down_trip_filter(spark, data_dir):
    with plans_run(spark) as plans:
        points.day_timeline(spark, data_dir)
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(trip,", "".join(plans))


@pytest.mark.parametrize(
    "limit, join", [(1 << 26, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_point_table_scans_twice_and_selects_join_by_measured_size(
    spark, data_dir, limit, join
):
    with session_settings(spark, {settings.BROADCAST_BYTES: limit}), plans_run(
        spark
    ) as plans:
        point_features(track_points(spark, data_dir)).write.format("noop").mode(
            "append"
        ).save()
    assert len(re.findall(r"Location: .*/track_points\b", "".join(plans))) == 2
    assert re.findall(r"\w+Join", plans[0]) == [join]


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("leg_distance", "track_points", 2),
        ("remove_position_spikes", "track_points", 2),
        ("forward_fill_addresses", "track_points", 3),
        ("build_trip_table", "feature_data", 1),
    ],
)
def test_query_scan_count_across_all_jobs(spark, data_dir, name, table, scans):
    with plans_run(spark) as plans:
        catalog()[name](spark, data_dir).write.format("noop").mode("append").save()
    assert len(re.findall(rf"Location: .*/{table}\b", "".join(plans))) == scans
