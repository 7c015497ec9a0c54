"""Every GPX parsing job must send documents that need Expat to Python workers in small Arrow batches."""

import pytest

from tests import awkward, brute_force
from tests.builders import at, make_dataframe, make_gpx, write_files
from tests.compare import assert_same_rows
from wayfold.operators.places import PlaceIndex
from wayfold.plans.trip_job import ingest_recordings
from wayfold.plans.updates import upsert_recordings
from wayfold.plans.validation import validate_files
from wayfold.plans.workspace import TRIP_TABLE, Workspace
from wayfold.sources import gpx
from wayfold.sources.track_folder import TrackFolder

# Synthetic recording: the comment after the root element inflates its size and forces parsing with Expat.
RECORDING = f"{make_gpx([(0, 10, 20), (60, 10.01, 20)])}<!-- {'filler ' * 50_000}-->"


@pytest.fixture
def texts(spark) -> dict[str, str]:
    return {
        f"data/01_raw/{i}.gpx": RECORDING
        for i in range(8 * spark.sparkContext.defaultParallelism)
    }


@pytest.fixture
def documents(spark, texts):
    return make_dataframe(
        spark, [(path, at(0), text) for path, text in texts.items()], "gpx_files"
    )


@pytest.fixture(autouse=True)
def refusing_large_batches(monkeypatch):
    original_bare_roots = gpx._bare_roots

    def bare_roots_with_size_limit(batch):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return original_bare_roots(batch)

    monkeypatch.setattr(gpx, "_bare_roots", bare_roots_with_size_limit)


def test_ingestion_stays_within_batch_size_limit(spark, texts, tmp_path):
    track_folder = TrackFolder(spark, write_files(tmp_path / "raw", texts))
    merged_df = ingest_recordings(
        Workspace(spark, str(tmp_path / "workspace")), track_folder
    )
    assert_same_rows(merged_df, brute_force.read_recordings(texts)[0])


def test_upsert_stays_within_batch_size_limit(spark, texts, documents, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    upsert_recordings(
        workspace,
        documents,
        PlaceIndex(make_dataframe(spark, awkward.places(), "places")),
    )
    assert_same_rows(
        workspace.tables.read(TRIP_TABLE).select("trip"), [(path,) for path in texts]
    )


def test_validation_stays_within_batch_size_limit(texts, documents, tmp_path):
    report_df = validate_files(documents, str(tmp_path / "quarantine"))
    assert_same_rows(
        report_df, [(path, gpx.OK, len(RECORDING), 2, 0) for path in texts]
    )
