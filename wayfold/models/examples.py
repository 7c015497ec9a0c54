"""Label and feature preparation for supervised trip models."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, minute, trim, weekday

from wayfold.functions import clock

MODES = ("walk", "bike", "bus", "car")

_EXAMPLES_PER_PARTITION = 250_000
_SECONDS_PER_DEGREE = 240
_MISSING_FEATURE_VALUE = -1.0


def with_label(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each trip's ``label``: its trimmed, lowercased activity if that is in ``MODES``, otherwise null."""
    activity = lower(trim("activity"))
    return trips.join(
        labels.filter(activity.isin(*MODES)).select("trip", activity.alias("label")),
        "trip",
        "left",
    )


def start_features() -> dict[str, Column]:
    """Return start-time features in local solar time, which needs no time zone and aligns rush hours across cities."""
    solar_time = clock.add_seconds(
        col("start_time"), (col("origin_longitude") * _SECONDS_PER_DEGREE).cast("long")
    )
    hour = F.hour(solar_time) + minute(solar_time) / 60
    return {
        "solar_hour": hour,
        "hours_from_noon": F.abs(hour - 12),
        "is_weekend": weekday(solar_time.cast("date")) >= 5,
    }


def with_features(trips: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Assemble the ``features`` vector. Values are non-negative, so nulls are imputed as -1 for trees to split on."""
    imputed = {
        name: coalesce(value.cast("double"), lit(_MISSING_FEATURE_VALUE))
        for name, value in features.items()
    }
    return VectorAssembler(inputCols=list(imputed), outputCol="features").transform(
        trips.withColumns(imputed)
    )


def sort_for_training(examples: DataFrame) -> DataFrame:
    """Repartition and sort to make training independent of input order, as random forests sample by row position."""
    num_partitions = 1 + examples.count() // _EXAMPLES_PER_PARTITION
    return examples.repartition(num_partitions, "start_time").sortWithinPartitions(
        "start_time", "trip"
    )
