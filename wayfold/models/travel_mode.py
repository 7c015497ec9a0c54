"""Classify each trip's travel mode (walk, bike, bus or car) from its motion features."""

from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, try_divide, when

from wayfold.analytics.movement import aggregate_timed_legs
from wayfold.functions import clock
from wayfold.functions.numbers import speed_kmh
from wayfold.models.examples import (
    MODES,
    sort_for_training,
    start_features,
    with_features,
    with_label,
)
from wayfold.operators.trips import direct_distance_km, endpoint_measures
from wayfold.scratch import materialize

# Speed band boundaries in km/h. Legs at or above the last boundary are treated as GPS errors.
_SPEED_BAND_EDGES = (0, 1.5, 7, 12, 18, 26, 36, 50, 160)
_PAUSE_SECONDS = 300


def classify_modes(
    points: DataFrame, labels: DataFrame, cutoff: str, model_path: str
) -> DataFrame:
    """Train on the labelled trips before ``cutoff``, save the model, and classify all other trips."""
    trips = materialize(with_label(motion_profiles(points), labels))
    is_training = (
        col("label").isNotNull() & (col("start_time") < clock.timestamp_literal(cutoff))
    ).eqNullSafe(True)
    if trips.filter(is_training).isEmpty():
        return trips.limit(0).select("trip", "label", lit("").alias("predicted_mode"))
    train(trips.filter(is_training), model_path)
    return predict(trips.filter(~is_training), model_path).select(
        "trip", "label", "predicted_mode"
    )


def motion_profiles(points: DataFrame) -> DataFrame:
    """Return each trip's ``start_time`` and ``features``, including time share per speed band, speeds and distance."""
    km, seconds = col("km"), col("seconds")
    speed = when(seconds <= _PAUSE_SECONDS, speed_kmh(km, seconds))
    band_seconds = {
        f"band_{index}": when((speed >= low) & (speed < high), seconds)
        for index, (low, high) in enumerate(pairwise(_SPEED_BAND_EDGES))
    }
    is_moving = (speed >= _SPEED_BAND_EDGES[1]) & (speed < _SPEED_BAND_EDGES[-1])
    moving_metrics = {
        "moving_km": when(is_moving, km),
        "speed_by_km": when(is_moving, speed * km),
    }
    trips = aggregate_timed_legs(
        points, endpoint_measures(), band_seconds | moving_metrics
    )

    recorded_seconds = sum(map(col, band_seconds))
    moving_speed = speed_kmh(col("moving_km"), recorded_seconds - col("band_0"))
    overall_speed = speed_kmh(col("moving_km"), recorded_seconds)
    cruising_speed = try_divide("speed_by_km", "moving_km")
    features = {
        **{
            f"share_{band}": try_divide(band, recorded_seconds) for band in band_seconds
        },
        "moving_speed": moving_speed,
        "overall_speed": overall_speed,
        "cruising_speed": cruising_speed,
        "unevenness": try_divide(cruising_speed, moving_speed),
        "stop_and_go": try_divide(cruising_speed, overall_speed),
        "direct_km": direct_distance_km(),
    }
    return with_features(trips, features | start_features()).select(
        "trip", "start_time", "features"
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a random forest classifier to ``motion_profiles`` rows with a ``label``, and save the model."""
    classifier = RandomForestClassifier(
        labelCol="mode", numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=1
    )
    label_index = array_position(lit(list(MODES)), col("label")) - 1
    training_data = sort_for_training(examples).withColumn("mode", label_index)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(MODES)}}
    classifier.fit(training_data.withMetadata("mode", label_metadata)).save(model_path)


def predict(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_mode`` to ``motion_profiles`` rows using the saved model."""
    predictions = RandomForestClassificationModel.load(model_path).transform(profiles)
    mode = get(lit(list(MODES)), col("prediction").cast("int"))
    return predictions.select(*profiles.columns, mode.alias("predicted_mode"))
