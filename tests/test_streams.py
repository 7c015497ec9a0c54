"""Streaming queries must produce the same tables regardless of micro-batch boundaries or where they fail."""

import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import make_arrow_table, at
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.executions import rows_scanned
from wayfold.queries import catalog, streams
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.clean_fixes import CleanFixes

STREAMING_QUERIES = {
    name: query for name, query in catalog().items() if name.startswith("stream_")
}


class Feed:
    """An input directory that simulates a live feed by appending one Parquet file at a time."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._files = folder / "live_fixes.parquet"
        self._files.mkdir(parents=True)
        self._numbers = itertools.count()
        pq.write_table(
            make_arrow_table(awkward.places(), "places"), folder / "places.parquet"
        )

    def deliver(self, rows) -> None:
        pq.write_table(
            make_arrow_table(rows, "live_fixes"),
            self._files / f"{next(self._numbers)}.parquet",
        )


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(tmp_path / "feed")


def make_fix(minutes: int, trip: str = "ride", latitude: float = 10.0) -> tuple:
    return minutes, 1, trip, at(60 * minutes).isoformat(), latitude, 20.0, None, at(0)


def inject_failure_after(patch, target, method_name: str) -> None:
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    patch.setattr(target, method_name, call_then_raise)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_handles_late_fixes_restarts_and_partial_batches(
    spark, feed, tmp_path, monkeypatch, name
):
    def run_query():
        return STREAMING_QUERIES[name](spark, feed.folder, str(tmp_path / "job"))

    rows = awkward.live_fixes()
    feed.deliver(rows[:25])
    assert_matches_reference_sql(run_query(), feed.folder, name)

    after_upsert = (KeyedTable, "upsert")
    after_batch = (CleanFixes, "process")
    failure_points = {
        "stream_clean_fixes": [after_batch] * 2,
        "stream_latest_position": [after_upsert] * 2,
    }
    for batch, failure_point in zip(
        (rows[20:70], rows[70:]), failure_points.get(name, [after_upsert, after_batch])
    ):
        feed.deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_failure_after(patch, *failure_point)
            run_query()
        assert_matches_reference_sql(run_query(), feed.folder, name)

    feed.deliver(rows)
    assert_matches_reference_sql(run_query(), feed.folder, name)


def test_rejected_fixes_are_stored_with_reason(spark, awkward_dir, tmp_path):
    streams.stream_clean_fixes(spark, awkward_dir, str(tmp_path))
    rejected_rows = CleanFixes(spark, str(tmp_path)).refused().collect()
    reasons = {
        row.time_text: row.reason for row in rejected_rows if row.trip == "spellings"
    }
    assert Counter(reasons.values()) == {"time": 12, "lateness": 4}
    assert (
        reasons["2023-04-30T23:39:59.999999Z"] == "lateness"
        and "2023-04-30T23:40:00Z" not in reasons
    )
    assert {row.reason for row in rejected_rows if row.trip == "positions"} == {
        "position"
    }


def test_late_fix_merges_two_sessions(spark, feed, tmp_path):
    feed.deliver([make_fix(0), make_fix(60, "return"), make_fix(91)])
    assert (
        streams.stream_device_sessions(
            spark, feed.folder, str(tmp_path / "job")
        ).count()
        == 3
    )
    feed.deliver([make_fix(30)])
    sessions_df = streams.stream_device_sessions(
        spark, feed.folder, str(tmp_path / "job")
    )
    assert_same_rows(
        sessions_df, [(1, at(0), at(3600), 3, 2), (1, at(91 * 60), at(91 * 60), 1, 1)]
    )


def test_late_fix_updates_trip_origin_and_removes_empty_group(spark, feed, tmp_path):
    feed.deliver([make_fix(70, latitude=50.0)])
    assert_same_rows(
        streams.stream_city_demand(spark, feed.folder, str(tmp_path / "job")),
        [(None, at(3600), 1)],
    )
    feed.deliver([make_fix(5)])
    assert_same_rows(
        streams.stream_city_demand(spark, feed.folder, str(tmp_path / "job")),
        [("Elm", at(0), 1)],
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_small_batch_avoids_full_history_scan(spark, feed, tmp_path, name):
    def make_device_fix(device_id: int, hour: int) -> tuple:
        event_time = at(3600 * hour + device_id % 3600)
        return (
            device_id,
            device_id,
            f"trip {device_id:06}",
            event_time.isoformat(),
            10.0,
            20.0,
            None,
            event_time,
        )

    feed.deliver(
        [make_device_fix(device_id, device_id // 2500) for device_id in range(50_000)]
    )
    STREAMING_QUERIES[name](spark, feed.folder, str(tmp_path / "job"))
    feed.deliver([make_device_fix(7, 30)])
    with rows_scanned(spark) as scan_row_counts:
        STREAMING_QUERIES[name](spark, feed.folder, str(tmp_path / "job"))
    assert sum(scan_row_counts) < 10_000
