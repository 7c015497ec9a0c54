"""End-to-end tests from GPX files to output tables: full runs, resumed runs, incremental updates and streaming."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import awkward, brute_force
from tests.builders import (
    at,
    make_dataframe,
    make_gpx,
    in_process_database,
    write_files,
    write_tables,
)
from tests.compare import assert_matches_reference_sql, assert_same_rows
from wayfold import cli
from wayfold.operators.places import PlaceIndex
from wayfold.plans.trip_job import (
    STAGES,
    RejectedFileError,
    TripJob,
    reconcile_row_counts,
)
from wayfold.plans.updates import apply_changes
from wayfold.plans.workspace import POINT_TABLE, REPORT_TABLE, TRIP_TABLE, Workspace
from wayfold.sources.sql_tables import CatalogTables, JdbcTables
from wayfold.sources.track_folder import FileFilter, TrackFolder
from wayfold.streaming import track_files
from wayfold.streaming.track_files import TrackFileStream

LONG_GPX = make_gpx(
    [(0, 10, 20), (60, 10.01, 20)], [], [(120, 10.02, 20), (400, 10.03, 20)]
)
SHORT_GPX = make_gpx([(0, 48, 2)])

# Synthetic recordings. The last three are intentionally invalid.
CONTENT_BY_FILENAME = {
    "plain.gpx": LONG_GPX,
    "a+b 5% a%20b, [ñ].gpx": LONG_GPX,
    "nodotgpx": SHORT_GPX,
    "2023-03-19 15:17.gpx": SHORT_GPX,
    "notes 15:17.txt": SHORT_GPX,
    "UPPER.GPX": SHORT_GPX,
    "_hidden.gpx": SHORT_GPX,
    "_metadata.gpx": SHORT_GPX,
    "_kind=odd.gpx": SHORT_GPX,
    ".hidden.gpx": SHORT_GPX,
    "old/nested.gpx": SHORT_GPX,
    "year=2023/nested.gpx": SHORT_GPX,
    "folder.gpx/nested.gpx": SHORT_GPX,
    "cut.gpx": LONG_GPX[:-30],
    "empty.gpx": "",
    "trackless.gpx": "<gpx/>",
}
FILES = {f"data/01_raw/{name}": text for name, text in CONTENT_BY_FILENAME.items()}

CHANGES = [
    (change_id, f"data/01_raw/{name}", at(seconds), operation, text)
    for change_id, (name, seconds, operation, text) in enumerate(
        [
            ("plain.gpx", 1, "put", SHORT_GPX),
            ("nodotgpx", 9, "delete", None),
            ("cut.gpx", 1, "put", LONG_GPX),
            ("new.gpx", 1, "put", SHORT_GPX),
            ("absent.gpx", 1, "delete", None),
            ("nodotgpx", 2, "put", LONG_GPX),
            ("new.gpx", 1, "put", LONG_GPX),
            ("a+b 5% a%20b, [ñ].gpx", 1, "put", None),
            ("empty.gpx", 1, "delete", None),
            ("notes.txt", 1, "put", LONG_GPX),
        ]
    )
]


class Stopped(Exception):
    """Raised to simulate a crash."""


@pytest.fixture(scope="module")
def index(spark):
    return PlaceIndex(make_dataframe(spark, awkward.places(), "places"))


@pytest.fixture
def recordings(spark, tmp_path):
    return TrackFolder(spark, write_files(tmp_path / "raw", FILES))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


def assert_tables_match_files(
    workspace: Workspace, content_by_path: dict[str, str]
) -> None:
    points, rejected = brute_force.read_recordings(content_by_path)
    expected = write_tables(
        Path(workspace.folder).parent / "expected",
        track_points=points,
        places=awkward.places(),
    )
    assert_matches_reference_sql(
        workspace.tables.read(POINT_TABLE), expected, "point_features"
    )
    assert_matches_reference_sql(
        workspace.tables.read(TRIP_TABLE), expected, "trip_table"
    )
    assert_same_rows(workspace.rejected.read(), rejected)


def get_file_mtimes(*folders: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
    }


def inject_failure_before_trip_write(patch, workspace: Workspace) -> None:
    replace_trips = workspace.tables.replace_trips

    def fail_on_trip_table(table_name, trips, rows):
        if table_name == TRIP_TABLE:
            raise Stopped
        replace_trips(table_name, trips, rows)

    patch.setattr(workspace.tables, "replace_trips", fail_on_trip_table)


def test_listing_preserves_filenames_and_is_not_recursive(spark, recordings):
    assert_same_rows(
        recordings.list_files(),
        [(path,) for path in FILES if brute_force.is_recording(path)],
    )
    assert_same_rows(recordings.read_points(), brute_force.read_recordings(FILES)[0])
    assert_same_rows(
        TrackFolder(spark, recordings.path, FileFilter("", ".GPX")).list_files(),
        [("UPPER.GPX",)],
    )
    assert (
        "LocalRelation" not in recordings.list_files()._jdf.queryExecution().toString()
    )


def test_rerun_overwrites_all_outputs(spark, workspace, recordings, index, tmp_path):
    earlier_files = {"data/01_raw/gone.gpx": LONG_GPX, "data/01_raw/x.gpx": "x"}
    earlier_recordings = TrackFolder(
        spark, write_files(tmp_path / "other", earlier_files)
    )
    TripJob(workspace, earlier_recordings, index).run()
    TripJob(workspace, recordings, index).run()
    assert_tables_match_files(workspace, FILES)
    assert_same_rows(workspace.merged.read(), brute_force.read_recordings(FILES)[0])
    for layer in (workspace.merged, workspace.enriched):
        part_file = max(Path(layer.path).glob("*.parquet"), key=os.path.getsize)
        assert pq.read_metadata(part_file).row_group(0).column(0).compression == "GZIP"


def test_empty_folder_produces_empty_outputs(spark, workspace, index, tmp_path):
    (tmp_path / "data/01_raw").mkdir(parents=True)
    TripJob(workspace, TrackFolder(spark, str(tmp_path)), index).run()
    assert_tables_match_files(workspace, {})


def test_strict_mode_fails_before_writing_merged_layer(workspace, recordings):
    with pytest.raises(RejectedFileError, match="cut.gpx: malformed"):
        TripJob(workspace, recordings, strict=True).run("ingest")
    assert not workspace.merged.is_whole()


@pytest.mark.parametrize("stage", ["typo", "ingest", "enrich"])
def test_unknown_stage_or_missing_inputs_raises(workspace, stage):
    with pytest.raises(ValueError, match=stage):
        TripJob(workspace).run(stage)


def test_resume_runs_pending_stages_from_saved_layers(
    spark, workspace, recordings, index
):
    TripJob(workspace, recordings, index).run("ingest", "enrich")
    workspace.tables.replace(POINT_TABLE, workspace.enriched.read().limit(1))
    layer_mtimes = get_file_mtimes(workspace.merged.path, workspace.enriched.path)

    job = TripJob(Workspace(spark, workspace.folder))
    assert job.pending() == ("points", "trips")
    job.resume()
    assert (
        get_file_mtimes(workspace.merged.path, workspace.enriched.path) == layer_mtimes
    )
    assert_tables_match_files(workspace, FILES)
    assert (
        sorted(row[1:4] for row in reconcile_row_counts(workspace).collect())
        == [(1, 1, 1)] * 2 + [(4, 4, 4)] * 2
    )

    workspace_mtimes = get_file_mtimes(workspace.folder)
    job.resume()
    assert get_file_mtimes(workspace.folder) == workspace_mtimes

    TripJob(workspace, recordings).run("ingest")
    assert job.pending() == STAGES[1:]


def test_apply_changes_recovers_from_failure_and_is_idempotent(
    spark, workspace, recordings, index, monkeypatch
):
    TripJob(workspace, recordings, index).run()
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(f"{workspace.folder}/tables").items()
        if path.is_file()
    }
    first_batch = make_dataframe(spark, CHANGES[:5] * 2, "file_changes")
    second_batch = make_dataframe(spark, CHANGES[5:], "file_changes")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_trip_write(patch, workspace)
        apply_changes(workspace, first_batch, index)
    for batch in (first_batch, second_batch, first_batch):
        apply_changes(workspace, batch, index)
    assert_tables_match_files(workspace, brute_force.after_changes(FILES, CHANGES))
    assert initial_mtimes.items() <= get_file_mtimes(workspace.folder).items()


def test_job_and_updates_write_to_jdbc(spark, recordings, index, tmp_path):
    jdbc_url = in_process_database()
    workspace = Workspace(
        spark, str(tmp_path / "work"), JdbcTables(spark, jdbc_url, connections=2)
    )
    job = TripJob(workspace, recordings, index)
    job.run()
    assert job.pending() == ()
    assert len(spark.read.jdbc(jdbc_url, TRIP_TABLE).columns) == 29
    apply_changes(workspace, make_dataframe(spark, CHANGES, "file_changes"), index)
    assert_tables_match_files(workspace, brute_force.after_changes(FILES, CHANGES))


def test_stream_ingests_each_file_exactly_once(
    spark, workspace, recordings, index, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        inject_failure_before_trip_write(patch, workspace)
        TrackFileStream(workspace, recordings, index).take_arrivals(files_per_batch=3)
    new_files = {
        "data/01_raw/ancient.gpx": LONG_GPX,
        "data/01_raw/take [2].gpx": SHORT_GPX,
        "data/01_raw/note.gpx": "note",
    }
    write_files(Path(recordings.root), new_files)
    os.utime(Path(recordings.path) / "ancient.gpx", (1000, 1000))
    TrackFileStream(workspace, recordings, index).take_arrivals()
    assert_tables_match_files(workspace, FILES | new_files)


def test_command_line(spark, recordings, awkward_dir, tmp_path, capsys):
    inputs = write_tables(
        tmp_path / "inputs", places=awkward.places(), file_changes=CHANGES
    )
    folder = str(tmp_path / "out")
    places_arg = f"--places={inputs}/places.parquet"
    cli.main(["run", folder, "--root", recordings.root, "--stage", "ingest"])
    cli.main(["run", folder, places_arg, "--resume"])
    cli.main(
        ["update", folder, places_arg, "--changes", f"{inputs}/file_changes.parquet"]
    )
    cli.main(["report", folder])
    workspace = Workspace(
        spark, folder, CatalogTables(spark, f"{folder}/tables", "wayfold")
    )
    assert_tables_match_files(workspace, brute_force.after_changes(FILES, CHANGES))
    assert spark.sql(f"SELECT max(trips) FROM wayfold.{REPORT_TABLE}").first()[0] == 4

    cli.main(["list"])
    assert "trip_metrics" in capsys.readouterr().out
    cli.main(["query", "city_or_town", awkward_dir, "--save", str(tmp_path / "cities")])
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "cities")), awkward_dir, "city_or_town"
    )


def test_run_update_and_watch_enrich_trips_from_geocode_cache(
    spark, tmp_path, monkeypatch
):
    towns = {"48, 2": "Old", "4.8e1, 2": "Elm"}
    responses = [
        (n, key, at(n), f'{{"address": {{"town": "{town}"}}}}')
        for n, (key, town) in enumerate(towns.items())
    ]
    change = (1, "data/01_raw/put.gpx", at(0), "put", SHORT_GPX)
    inputs = write_tables(
        tmp_path / "inputs", geocoder_replies=responses, file_changes=[change]
    )
    root = write_files(
        tmp_path / "raw",
        {"data/01_raw/run.gpx": SHORT_GPX, "data/01_raw/unknown.gpx": LONG_GPX},
    )
    common_args = [
        str(tmp_path / "out"),
        f"--geocode-cache={tmp_path}/cache",
        "--database=answered",
    ]
    cli.main(
        [
            "geocodes",
            f"{tmp_path}/cache",
            "--replies",
            f"{inputs}/geocoder_replies.parquet",
        ]
    )
    cli.main(["run", *common_args, "--root", root])
    assert (
        spark.table(f"answered.{TRIP_TABLE}").filter("origin_city = 'Elm'").count() == 1
    )
    cli.main(["update", *common_args, "--changes", f"{inputs}/file_changes.parquet"])

    pending_batches = [
        {"data/01_raw/watched.gpx": SHORT_GPX, "data/01_raw/empty.gpx": ""}
    ]

    def fake_sleep(_: float) -> None:
        if not pending_batches:
            raise Stopped
        write_files(Path(root), pending_batches.pop())

    monkeypatch.setattr(
        track_files, "time", SimpleNamespace(monotonic=lambda: 0, sleep=fake_sleep)
    )
    with pytest.raises(Stopped):
        cli.main(["watch", *common_args, "--root", root, "--every", "1 minute"])
    cities = spark.table(f"answered.{TRIP_TABLE}").selectExpr(
        "substr(trip, 13)", "origin_city"
    )
    assert_same_rows(
        cities,
        [
            ("run.gpx", "Elm"),
            ("put.gpx", "Elm"),
            ("watched.gpx", "Elm"),
            ("unknown.gpx", None),
        ],
    )
    assert_same_rows(
        Workspace(spark, common_args[0]).rejected.read(),
        [("data/01_raw/empty.gpx", "malformed")],
    )
