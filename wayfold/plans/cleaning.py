"""Remove invalid GPS positions and save the cleaned tracks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wayfold.analytics.quality import cleaning_report, flag_invalid_positions
from wayfold.sources.layers import save_layer


def remove_position_spikes(points: DataFrame, folder: str) -> DataFrame:
    """Partition the points into ``layer=cleaned`` and ``layer=removed`` under a new ``folder``, in one write.

    Removed points have a ``reason``. Returns the ``cleaning_report``.
    """
    layer = when(col("reason").isNull(), "cleaned").otherwise("removed")
    saved_points = save_layer(
        flag_invalid_positions(points).withColumn("layer", layer),
        folder,
        partition_by=["layer"],
    )
    return cleaning_report(saved_points, saved_points.filter(col("layer") == "cleaned"))
