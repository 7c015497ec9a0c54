"""Predict trip duration from trip distance and start time."""

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, log

from wayfold.functions import clock
from wayfold.models.examples import (
    MODES,
    sort_for_training,
    start_features,
    with_features,
    with_label,
)
from wayfold.operators.trips import direct_distance_km
from wayfold.scratch import materialize

MINUTES_RANGE = (1, 180)
KM_RANGE = (0.1, 100)


def predict_durations(
    trips: DataFrame, labels: DataFrame, cutoff: str, model_path: str
) -> DataFrame:
    """Train on the ``trip_metrics`` rows before ``cutoff``, save the model, and score the later trips."""
    examples = materialize(duration_examples(trips, labels))
    is_training = col("start_time") < clock.timestamp_literal(cutoff)
    if examples.filter(is_training).isEmpty():
        return examples.limit(0).select(
            "trip", "elapsed_time", lit(0.0).alias("predicted_minutes")
        )
    train(examples.filter(is_training), model_path)
    return predict(examples.filter(~is_training), model_path).select(
        "trip", "elapsed_time", "predicted_minutes"
    )


def duration_examples(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Return trips with a plausible distance and duration, along with the predictors available before departure."""
    valid_trips = trips.filter(
        col("elapsed_time").between(*MINUTES_RANGE) & col("distance").between(*KM_RANGE)
    )
    input_columns = [
        "trip",
        "start_time",
        "distance",
        "origin_longitude",
        direct_distance_km().alias("direct_km"),
    ]
    return with_label(valid_trips.select(*input_columns, "elapsed_time"), labels)


def train(examples: DataFrame, model_path: str) -> None:
    """Fit and save a random forest. The target is log pace (minutes per km), which generalises to unseen distances."""
    regressor = RandomForestRegressor(
        labelCol="log_pace",
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    training_data = sort_for_training(examples).withColumn(
        "log_pace", log(col("elapsed_time") / _clamped_distance_km())
    )
    regressor.fit(_with_features(training_data)).save(model_path)


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the saved model. ``elapsed_time`` is not required."""
    predictions = RandomForestRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    min_minutes, max_minutes = map(lit, MINUTES_RANGE)
    minutes = least(
        greatest(exp("prediction") * _clamped_distance_km(), min_minutes), max_minutes
    )
    return predictions.select(*examples.columns, minutes.alias("predicted_minutes"))


def _clamped_distance_km() -> Column:
    """Cap the recorded distance based on the straight-line distance, since GPS jumps add distance but no time."""
    return least("distance", 1.5 * col("direct_km") + 0.5)


def _with_features(examples: DataFrame) -> DataFrame:
    distance_features = {
        "likely_km": _clamped_distance_km(),
        "excess_km": col("distance") - _clamped_distance_km(),
    }
    mode_features = {f"is_{mode}": col("label").eqNullSafe(mode) for mode in MODES}
    return with_features(examples, distance_features | mode_features | start_features())
