"""Incremental ingestion of recordings from the landing directory into the point and trip tables."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame

from wayfold.operators.places import AddressSource
from wayfold.plans.updates import upsert_recordings
from wayfold.plans.workspace import TRIP_TABLE, Workspace
from wayfold.sources.track_folder import TrackFolder
from wayfold.streaming.job import StreamJob


class TrackFileStream(StreamJob):
    """Ingests each file once. Rejected files, including empty ones, are recorded without failing the stream."""

    def __init__(
        self, workspace: Workspace, recordings: TrackFolder, index: AddressSource
    ):
        super().__init__(workspace.spark, f"{workspace.folder}/watch")
        self.workspace = workspace
        self.recordings = recordings
        self.index = index

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_recordings(self.workspace, self.recordings.read(batch_df), self.index)

    def result(self) -> DataFrame:
        if not self.workspace.tables.exists(TRIP_TABLE):
            empty_df = self.spark.createDataFrame(
                [], "file_path string, file_text string"
            )
            upsert_recordings(self.workspace, empty_df, self.index)
        return self.workspace.tables.read(TRIP_TABLE)

    def take_arrivals(self, files_per_batch: int = 100_000) -> DataFrame:
        """Discover new files, ingest them with ``catch_up``, and return the trip table."""
        return self.catch_up(
            self.recordings.arrivals(f"{self.folder}/arrivals", files_per_batch)
        )

    def watch(self, every: timedelta, files_per_batch: int = 100_000) -> None:
        """Poll for and ingest new files at the given interval until the process is stopped."""
        while True:
            next_poll_time = time.monotonic() + every.total_seconds()
            self.take_arrivals(files_per_batch)
            time.sleep(max(next_poll_time - time.monotonic(), 0))
