"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from wayfold.sources import files


class StreamJob(ABC):
    """A streaming job that maintains output tables, stored in one directory along with its checkpoint.

    Spark replays an uncommitted micro-batch after a restart, so ``process`` must be idempotent,
    even when a previous attempt only partially completed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return source_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self._run(source_df, availableNow=True)
        return self.result()

    def follow(self, source_df: DataFrame, trigger_interval: str) -> None:
        """Process new data every ``trigger_interval``, such as ``'1 minute'``, until the query is stopped."""
        self._run(source_df, processingTime=trigger_interval)

    def _run(self, source_df: DataFrame, **trigger) -> None:
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        with files.limit_listing_parallelism(self.spark):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
            try:
                query.awaitTermination()
            finally:
                query.stop()
