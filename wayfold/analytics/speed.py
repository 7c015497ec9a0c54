"""Trip distance, duration and speed statistics. ``trips`` is the output of ``trip_metrics``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    try_divide,
    when,
)

from wayfold.functions import clock
from wayfold.functions.grid import CELL_COLUMNS, cell_columns
from wayfold.functions.numbers import speed_kmh
from wayfold.operators.frames import union_by_name
from wayfold.operators.medians import aggregate_with_median, exact_medians
from wayfold.operators.places import PlaceIndex, locate_origins
from wayfold.operators.trips import TRIP_METRIC_COLUMNS, with_leg_metrics
from wayfold.scratch import materialize


def trip_summary(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact distance, duration and speed statistics, with one row per metric and ``by`` group."""
    unpivoted = materialize(
        trips.unpivot(list(by), list(TRIP_METRIC_COLUMNS), "measure", "value")
    )
    values = unpivoted.withColumn("is_trip", lit(True))
    if not by:
        # As with any global aggregate, return a row for each metric even when the input is empty.
        metrics = trips.sparkSession.sql("SELECT 1").select(
            explode(lit(list(TRIP_METRIC_COLUMNS))).alias("measure")
        )
        values = union_by_name(values, metrics)
    aggregates = [
        count("is_trip").alias("trips"),
        count("value").alias("known"),
        F.sum("value").alias("total"),
        avg("value").alias("mean"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]
    summary = aggregate_with_median(
        values, [*by, "measure"], aggregates, "value", "median"
    )
    return summary.select(
        *by,
        "measure",
        "trips",
        "known",
        "total",
        "mean",
        "minimum",
        "median",
        "maximum",
    )


def _hourly_speeds(trips: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        trips.select(
            *columns,
            clock.hour_of_day(col("start_time")).alias("hour"),
            "average_speed",
        )
    )


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Return the trip count and the mean and median speed per start hour."""
    aggregates = [count("*").alias("trips"), avg("average_speed").alias("mean_speed")]
    return aggregate_with_median(
        _hourly_speeds(trips), ["hour"], aggregates, "average_speed", "median_speed"
    )


def peak_hour_slowdown(
    trips: DataFrame, index: PlaceIndex, peak_hours: int = 4
) -> DataFrame:
    """Return each city's peak hours and the median speed of trips that start in peak and off-peak hours."""
    origins = locate_origins(
        trips.filter(col("elapsed_time") > 0),
        index,
        ["start_time", "average_speed"],
        ["city"],
    )
    speeds = _hourly_speeds(origins.dropna(subset="city"), "city")
    rank_window = Window.partitionBy("city").orderBy(desc("count"), "hour")
    is_peak = row_number().over(rank_window) <= peak_hours
    city_hours = speeds.groupBy("city", "hour").count().withColumn("is_peak", is_peak)
    aggregates = [
        count("*").alias("trips"),
        sort_array(collect_set("hour")).alias("hours"),
    ]
    period_stats = aggregate_with_median(
        speeds.join(materialize(city_hours), ["city", "hour"]),
        ["city", "is_peak"],
        aggregates,
        "average_speed",
        "speed",
    )

    def pivot_value(peak: bool, name: str) -> Column:
        return F.max(when(col("is_peak") == peak, col(name)))

    city_stats = period_stats.groupBy("city").agg(
        array_join(pivot_value(True, "hours").cast("array<string>"), ",").alias(
            "peak_hours"
        ),
        pivot_value(True, "trips").alias("peak_trips"),
        coalesce(pivot_value(False, "trips"), lit(0)).alias("other_trips"),
        pivot_value(True, "speed").alias("peak_speed"),
        pivot_value(False, "speed").alias("other_speed"),
    )
    return city_stats.withColumn("speed_ratio", try_divide("peak_speed", "other_speed"))


def trip_length_histogram(
    trips: DataFrame, max_km: int = 50, bin_minutes: int = 5, max_minutes: int = 180
) -> DataFrame:
    """Count trips per 1 km distance bin and duration bin. The last bin on each axis is open-ended."""
    duration_bin = least(
        floor(col("elapsed_time") / bin_minutes) * bin_minutes, lit(max_minutes)
    )
    histogram = materialize(
        trips.groupBy(
            least(floor("distance"), lit(max_km)).alias("km_from"),
            when(col("elapsed_time") >= 0, duration_bin).alias("minutes_from"),
        ).agg(count("*").alias("trips"))
    )
    return histogram.withColumn(
        "share", col("trips") / lit(histogram.agg(F.sum("trips")).first()[0])
    )


def speed_outlier_trips(
    trips: DataFrame, mad_threshold: float = 3.0, min_mad: float = 1.0
) -> DataFrame:
    """Return trips whose speed is over ``mad_threshold`` median absolute deviations (MAD) from their hour's median."""
    speeds = _hourly_speeds(trips.filter(col("elapsed_time") > 0), "trip")
    medians = materialize(
        exact_medians(speeds, ["hour"], "average_speed", "median_speed")
    )
    # Both broadcasts are safe: each has at most 24 rows, one per hour.
    deviation = F.abs(col("average_speed") - col("median_speed"))
    deviations = speeds.join(broadcast(medians), "hour").withColumn(
        "deviation", deviation
    )
    return (
        deviations.join(
            broadcast(exact_medians(deviations, ["hour"], "deviation", "spread")),
            "hour",
        )
        .withColumn("spread", greatest("spread", lit(min_mad)))
        .filter(col("deviation") > mad_threshold * col("spread"))
        .select("trip", "hour", "average_speed", "median_speed", "spread")
    )


def timed_legs(points: DataFrame, max_seconds: float = 300.0) -> DataFrame:
    """Return the legs within segments that have a valid duration, with the ``hour`` of their end point."""
    legs = with_leg_metrics(points.drop("elevation"), within="segment")
    valid_legs = legs.filter(
        (col("leg_seconds") > 0) & (col("leg_seconds") <= max_seconds)
    )
    return valid_legs.withColumn("hour", clock.hour_of_day(col("time")))


def congestion_by_cell(points: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Compare the speed in each grid cell and hour of the day with that cell's all-day speed."""
    sums = [F.sum(name).alias(name) for name in ("legs", "leg_km", "leg_seconds")]
    legs = timed_legs(points).withColumns(
        {**cell_columns(cells_per_degree), "legs": lit(1)}
    )
    hourly_totals = legs.groupBy(*CELL_COLUMNS, "hour").agg(
        *sums, count_distinct("trip").alias("trips")
    )
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    return hourly_totals.select(
        *CELL_COLUMNS,
        "hour",
        "legs",
        "trips",
        speed_kmh(col("leg_km"), col("leg_seconds")).alias("speed"),
        speed_kmh(
            F.sum("leg_km").over(cell_window), F.sum("leg_seconds").over(cell_window)
        ).alias("all_day_speed"),
    ).withColumn("speed_ratio", try_divide("speed", "all_day_speed"))


def speed_quantiles(
    points: DataFrame, percentiles: Sequence[int] = (50, 85, 95), accuracy: int = 1000
) -> DataFrame:
    """Estimate leg speed percentiles per hour of the day, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        "leg_speed", [percentile / 100 for percentile in percentiles], accuracy
    )
    columns = [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
    return timed_legs(points).groupBy("hour").agg(count("*").alias("legs"), *columns)
