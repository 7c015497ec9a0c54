"""Forecast hourly trip starts per city for the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    weekday,
)

from wayfold.functions import clock
from wayfold.operators.places import PlaceIndex, locate_origins

_HOURS_PER_WEEK = 168
# Pseudo-counts, in trips, that shrink each level of the weekly profile towards the coarser one.
_UNIFORM_DAY_PRIOR_WEIGHT = 24
_POOLED_DAY_PRIOR_WEIGHT = 100
_UNIFORM_WEEK_PRIOR_WEIGHT = 70


def forecast_hourly_demand(
    trips: DataFrame, index: PlaceIndex, cutoff: str, level_weeks: int = 6
) -> DataFrame:
    """Return the ``forecast`` and actual ``trips`` per city and hour for the week starting on the ``cutoff`` date.

    The forecast is the city's recent weekly trip count, distributed by its historical day-of-week profile
    and its weekday or weekend hourly profile. Shares based on few trips are shrunk towards coarser
    estimates. Only trips before ``cutoff`` are used for the forecast.
    """
    offset = col("offset")
    hours_from_cutoff = floor(
        clock.seconds_between(clock.timestamp_literal(cutoff), col("start_time"))
        / clock.HOUR
    )
    starts = locate_origins(trips, index, ["start_time"], ["city"]).select(
        "city", hours_from_cutoff.alias("offset")
    )
    slot_counts = (
        starts.dropna()
        .filter(offset < _HOURS_PER_WEEK)
        .groupBy("city", pmod(offset, _HOURS_PER_WEEK).cast("int").alias("slot"))
        .agg(
            count_if(offset < 0).alias("past"),
            count_if(offset.between(-level_weeks * _HOURS_PER_WEEK, -1)).alias(
                "recent"
            ),
            count_if(offset >= 0).alias("trips"),
            F.min(offset).alias("earliest"),
        )
    )
    weeks_observed = least(
        greatest(-F.min("earliest") / _HOURS_PER_WEEK, lit(1)), lit(level_weeks)
    )
    hourly_grid = (
        slot_counts.groupBy("city")
        .agg(
            F.sum("past").alias("all_past"),
            (F.sum("recent") / weeks_observed).alias("per_week"),
            map_from_entries(
                collect_list(struct("slot", struct("past", "trips")))
            ).alias("slots"),
        )
        .filter(col("all_past") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .withColumns(
            {name: try_element_at("slots", "slot")[name] for name in ("past", "trips")}
        )
        .fillna(0, ["past", "trips"])
        .withColumn(
            "hour_start",
            clock.add_seconds(
                clock.timestamp_literal(cutoff), col("slot") * clock.HOUR
            ),
        )
        .withColumns(
            {"hour": hour("hour_start"), "day": weekday(col("hour_start").cast("date"))}
        )
        .withColumn("is_weekend", col("day") >= 5)
    )
    day_share = _smoothed_share(
        _historical_total("day"),
        col("all_past"),
        lit(1 / 7),
        _UNIFORM_WEEK_PRIOR_WEIGHT,
    )
    pooled_hour_share = _smoothed_share(
        _historical_total("hour"),
        col("all_past"),
        lit(1 / 24),
        _UNIFORM_DAY_PRIOR_WEIGHT,
    )
    hour_share = _smoothed_share(
        _historical_total("is_weekend", "hour"),
        _historical_total("is_weekend"),
        pooled_hour_share,
        _POOLED_DAY_PRIOR_WEIGHT,
    )
    return hourly_grid.select(
        "city",
        "hour_start",
        "trips",
        (col("per_week") * day_share * hour_share).alias("forecast"),
    )


def _historical_total(*keys: str) -> Column:
    return F.sum("past").over(Window.partitionBy("city", *keys))


def _smoothed_share(
    count: Column, total: Column, prior: Column, prior_weight: float
) -> Column:
    return (count + prior_weight * prior) / (total + prior_weight)
