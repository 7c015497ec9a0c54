"""Data layers: intermediate results stored as Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.sources import files
from wayfold.sources.tables import SCHEMAS

POINTS_SCHEMA = SCHEMAS["track_points"]
ADDRESS_SCHEMA = ", ".join(f"{name} string" for name in ADDRESS_FIELDS)
ENRICHED_SCHEMA = f"{POINTS_SCHEMA}, {ADDRESS_SCHEMA}"

# The _SUCCESS marker distinguishes complete writes from partial ones. Some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Layer:
    """A Parquet directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType | str
    compression: str = "gzip"
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire layer with ``df``."""
        writer = df.write.mode("overwrite").options(
            compression=self.compression, **SUCCESS_MARKER_OPTIONS
        )
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *self.partition_by
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the layer using its declared schema."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def is_whole(self) -> bool:
        """Return whether the latest write completed, based on the ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")


def save_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new layer and read it back. Fails if ``path`` already exists."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
        path, compression=Layer.compression
    )
    return Layer(df.sparkSession, path, df.schema).read()
