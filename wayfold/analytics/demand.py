"""Trip demand by location and time.

``trips`` is the output of ``trip_ends``, or of ``trip_metrics`` where
distance or duration is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from wayfold.functions import clock
from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.operators.frames import union_by_name, with_position
from wayfold.operators.graphs import page_rank
from wayfold.operators.medians import aggregate_with_median
from wayfold.operators.places import PlaceIndex, locate_ends, locate_origins
from wayfold.operators.trips import ENDPOINT_ROLES
from wayfold.scratch import materialize

_SUBURB_COLUMNS = ["city", "suburb"]
_FLOW_COLUMNS = [
    f"{role}_{name}" for role in ENDPOINT_ROLES for name in _SUBURB_COLUMNS
]

# IANA zone names that Spark accepts although Java doesn't list them.
_EXTRA_TIME_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def _trips() -> Column:
    return count("*").alias("trips")


def _weekday_and_hour(time: Column) -> list[Column]:
    return [
        clock.weekday_name(time).alias("weekday"),
        clock.hour_of_day(time).alias("hour"),
    ]


def demand_by_place(
    endpoints: DataFrame, levels: Sequence[str] = ADDRESS_FIELDS
) -> DataFrame:
    """Return the trip count and share of all trips per ``role`` and place at each address level."""
    places = endpoints.unpivot("role", list(levels), "address_level", "place")
    counts = places.groupBy("role", "address_level", "place").agg(_trips())
    return counts.withColumn(
        "share",
        col("trips") / F.sum("trips").over(Window.partitionBy("role", "address_level")),
    )


def demand_by_time(trips: DataFrame) -> DataFrame:
    """Count trips by start weekday and hour, without time zone conversion."""
    return trips.groupBy(*_weekday_and_hour(col("start_time"))).agg(_trips())


def local_demand_by_time(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """Count trips by start weekday and hour in the origin's time zone, falling back to UTC if it is unknown."""
    origins = locate_origins(
        trips.dropna(subset="start_time"), index, ["start_time"], ["time_zone"]
    )
    raw_zone = col("time_zone")
    with_zone = origins.withColumn(
        "time_zone",
        when(_is_iana_zone(trips.sparkSession, raw_zone), raw_zone).otherwise("UTC"),
    )
    local_start = clock.local_time(col("start_time"), col("time_zone"))
    return with_zone.groupBy("time_zone", *_weekday_and_hour(local_start)).agg(_trips())


def _is_iana_zone(spark: SparkSession, zone_name: Column) -> Column:
    java = spark._jvm.java
    java_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones = [zone for zone in java_zones if not zone.startswith("SystemV/")]
    return zone_name.isin(*zones, *_EXTRA_TIME_ZONES)


def top_origins_by_hour(
    trips: DataFrame, index: PlaceIndex, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` origin neighbourhoods by trip count for each city and hour of the day."""
    origins = locate_origins(trips, index, ["start_time"], ["city", "neighbourhood"])
    rank_window = Window.partitionBy("city", "hour").orderBy(
        desc("trips"), "neighbourhood"
    )
    return (
        origins.dropna()
        .groupBy(
            "city", clock.hour_of_day(col("start_time")).alias("hour"), "neighbourhood"
        )
        .agg(_trips())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("city", "hour", col("position").cast("long"), "neighbourhood", "trips")
    )


def daily_demand_trend(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """Return daily trips and km per city, with the 7-day moving average and week-over-week change in trips.

    Missing dates between a city's first and last trip are filled with zeros.
    """
    city_window = Window.partitionBy("city").orderBy("start_date")
    fill_end_date = coalesce(
        date_sub(lead("start_date").over(city_window), 1), "start_date"
    )
    is_observed_day = col("day") == col("start_date")
    daily_totals = (
        locate_origins(trips, index, ["start_time", "distance"], ["city"])
        .dropna()
        .groupBy("city", col("start_time").cast("date").alias("start_date"))
        .agg(_trips(), F.sum("distance").alias("total_km"))
        .withColumn("until", fill_end_date)
        .withColumn("day", explode(clock.date_range(col("start_date"), col("until"))))
        .select(
            "city",
            col("day").alias("start_date"),
            when(is_observed_day, col("trips")).otherwise(0).alias("trips"),
            when(is_observed_day, col("total_km")).otherwise(0.0).alias("total_km"),
        )
    )
    return daily_totals.withColumns(
        {
            "mean_7_days": avg("trips").over(
                city_window.rowsBetween(-6, Window.currentRow)
            ),
            "week_change": col("trips") - lag("trips", 7).over(city_window),
        }
    )


def origin_destination_flows(trips: DataFrame, index: PlaceIndex) -> DataFrame:
    """Return the trip count, mean distance and median duration per origin-destination suburb pair."""
    measures = ["distance", "elapsed_time"]
    flows = materialize(
        locate_ends(trips, index, measures, _SUBURB_COLUMNS).select(
            *_FLOW_COLUMNS, *measures
        )
    )
    aggregations = [_trips(), avg("distance").alias("mean_km")]
    return aggregate_with_median(
        flows, _FLOW_COLUMNS, aggregations, "elapsed_time", "median_minutes"
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's active trip count, peak concurrency and the time the peak was first reached.

    The running sum of start and end events is computed in parallel within each minute, so the
    daily window only has to combine the per-minute aggregates.
    """
    start = col("start_time")
    end = col("end_time")
    midnight = col("trip_date").cast("timestamp_ntz")
    start_event = struct(greatest(start, midnight).alias("at"), lit(1).alias("change"))
    end_event = struct(end.alias("at"), lit(-1).alias("change"))
    concurrency = (
        trips.filter(end > start)
        .withColumn(
            "trip_date", explode(clock.date_range(start.cast("date"), end.cast("date")))
        )
        .filter(end > midnight)
        .select("trip_date", inline(array(start_event, end_event)))
        .filter(col("at").cast("date") == col("trip_date"))
        .groupBy(
            "trip_date", clock.time_slot(col("at"), clock.MINUTE).alias("minute"), "at"
        )
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
        .withColumn("peak", col("change"))
    )
    for keys in (["trip_date", "minute"], ["trip_date"]):
        preceding_sum = F.sum("change").over(
            Window.partitionBy(*keys).orderBy("at")
        ) - col("change")
        concurrency = (
            concurrency.withColumn("peak", preceding_sum + col("peak"))
            .groupBy(*keys)
            .agg(
                F.sum("change").alias("change"),
                F.sum("begun").alias("begun"),
                F.max("peak").alias("peak"),
                min_by("at", struct(-col("peak"), "at")).alias("at"),
            )
        )
    return concurrency.select("trip_date", "begun", "peak", "at").toDF(
        "trip_date", "active_trips", "peak_trips", "peak_at"
    )


def report_cube(trip_table: DataFrame) -> DataFrame:
    """Build a cube of demand and speed metrics over origin city, weekday and hour."""
    dimensions = {
        "by_city": "origin_city",
        "by_weekday": "origin_weekday",
        "by_hour": "origin_hour",
    }
    cube = trip_table.cube(*dimensions.values()).agg(
        *((grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        _trips(),
        F.sum("distance").alias("total_km"),
        F.sum("elapsed_time").alias("total_minutes"),
        avg("average_speed").alias("mean_speed"),
    )
    return cube.select(
        *dimensions,
        *dimensions.values(),
        "trips",
        "total_km",
        "total_minutes",
        "mean_speed",
    )


def suburb_flow_rank(
    trips: DataFrame, index: PlaceIndex, damping: float = 0.85
) -> DataFrame:
    """Return each suburb's departures, arrivals and PageRank ``score`` in the origin-destination graph."""
    flows = materialize(
        locate_ends(trips, index, [], _SUBURB_COLUMNS)
        .dropna()
        .groupBy(*_FLOW_COLUMNS)
        .agg(_trips())
    )
    origin_keys = _FLOW_COLUMNS[:2]
    destination_keys = _FLOW_COLUMNS[2:]
    endpoints = union_by_name(
        flows.select(*origin_keys, "trips", lit(0)).toDF(
            *_SUBURB_COLUMNS, "departures", "arrivals"
        ),
        flows.select(*destination_keys, lit(0), "trips").toDF(
            *_SUBURB_COLUMNS, "departures", "arrivals"
        ),
    )
    totals = endpoints.groupBy(*_SUBURB_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals"))
    )
    # Assigning node IDs in city order keeps most trips within one graph partition.
    suburbs = with_position(totals, _SUBURB_COLUMNS).withColumnRenamed(
        "position", "node"
    )
    node_ids = suburbs.select(*_SUBURB_COLUMNS, "node")
    edges = (
        flows.join(node_ids.toDF(*origin_keys, "node"), origin_keys)
        .join(node_ids.toDF(*destination_keys, "target"), destination_keys)
        .select("node", "target", col("trips").alias("weight"))
    )
    return suburbs.join(page_rank(suburbs, edges, damping), "node").drop("node")
