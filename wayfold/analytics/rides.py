"""Detect trips recorded on the same ride, such as by two phones in one vehicle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from wayfold.analytics.quality import group_duplicate_trips
from wayfold.functions import clock
from wayfold.functions.fingerprints import fingerprint
from wayfold.functions.geodesy import chord_km, sphere_vector, squared_chord
from wayfold.functions.grid import cube_key, with_cubes_in_reach
from wayfold.operators.blocks import (
    BLOCK_KEY,
    POINT_KEY,
    deduplicate_by_block,
    join_trip_values,
    drop_block_key,
)
from wayfold.operators.frames import union_by_name, with_prefix
from wayfold.operators.sizing import (
    broadcast_if_small,
    scale_shuffle_partitions,
    splittable,
)
from wayfold.scratch import materialize

_BUCKET_KEYS = ["cube", "slot"]
# Bucket size on all four axes, as a multiple of the match tolerance. A point probes fewer than two buckets on average.
_BUCKET_SIZE_FACTOR = 12
# A bucket is a hot key if its visit count exceeds both the minimum and this multiple of the trip's baseline count.
_HOT_KEY_MIN_VISITS = 64
_HOT_KEY_SKEW_FACTOR = 4
_DUPLICATES_PER_SALT = 64


def shared_rides(
    points: DataFrame,
    max_seconds: int = 15,
    max_km: float = 0.1,
    min_points: int = 5,
    min_share: float = 0.5,
) -> DataFrame:
    """Return pairs of trips where each has enough timestamped points close to the other's in time and space.

    Exact duplicate trips are matched once, using one representative per group. They are expanded back
    into individual pairs only for the final result.
    """
    timed_points = points.filter(col("time").isNotNull()).select(
        *POINT_KEY, "time", "latitude", "longitude"
    )
    trip_fingerprint = fingerprint("time", "latitude", "longitude").alias("fingerprint")
    is_eligible = (col("trip") == col("kept_trip")) & (col("points") >= min_points)
    tolerance = _MatchTolerance(max_seconds, max_km)
    with scale_shuffle_partitions(points):
        trips = materialize(
            group_duplicate_trips(
                materialize(
                    deduplicate_by_block(timed_points)
                    .groupBy("trip")
                    .agg(trip_fingerprint)
                )
            ).select(
                "trip", "kept_trip", "copies", col("fingerprint.rows").alias("points")
            )
        )
        eligible_points = deduplicate_by_block(
            join_trip_values(timed_points, trips.filter(is_eligible).select("trip"))
        )
        visits = materialize(tolerance.visits(eligible_points))
        matches = materialize(
            _count_matched_points(
                visits,
                _find_candidate_pairs(visits, tolerance, min_points, min_share),
                trips,
                tolerance,
            )
            .join(trips, "trip")
            .filter(_meets_match_threshold(col("matched"), min_points, min_share))
        )
    trip_stats = struct("kept_trip", "matched", "points", "copies")
    mutual_pairs = (
        matches.groupBy(least("trip", "other_trip"), greatest("trip", "other_trip"))
        .agg(F.min(trip_stats).alias("a"), F.max(trip_stats).alias("b"))
        .filter(col("a.kept_trip") != col("b.kept_trip"))
        .select("a", "b")
    )
    duplicated = trips.filter(is_eligible & (col("copies") > 1)).withColumn(
        "matched", col("points")
    )
    return _expand_duplicate_pairs(
        union_by_name(
            mutual_pairs,
            duplicated.select(trip_stats.alias("a"), trip_stats.alias("b")),
        ),
        trips,
    )


@dataclass(frozen=True)
class _MatchTolerance:
    """Maximum time and distance between two matching points. Space-time buckets are several times this size."""

    seconds: int
    km: float

    def visits(self, points: DataFrame) -> DataFrame:
        """Collect the GPS ``fixes`` per block and bucket, so a point joins to one row per block in a bucket."""
        vector = sphere_vector(col("latitude"), col("longitude"))
        micros = clock.micros_between(
            clock.timestamp_literal("1970-01-01"), col("time")
        )
        fixes = collect_list(struct("step", "micros", "latitude", "longitude")).alias(
            "fixes"
        )
        bucket = {
            "cube": cube_key(vector, self._side_km),
            "slot": self._slot(col("micros")),
        }
        return drop_block_key(
            points.withColumn("micros", micros)
            .withColumns(bucket)
            .groupBy(*BLOCK_KEY, *bucket)
            .agg(fixes)
        )

    def meetings(
        self, probe_visits: DataFrame, visits: DataFrame, *join_keys: str
    ) -> DataFrame:
        """Count the fixes of each ``trip`` in ``probe_visits`` that are ``matched`` by each ``other_trip``."""
        fix = col("fix")
        max_chord = chord_km(self.km)
        max_micros = round(self.seconds * 1_000_000)
        vector = sphere_vector(fix.latitude, fix.longitude)
        earliest = fix.micros - max_micros
        latest = fix.micros + max_micros

        def is_match(other: Column) -> Column:
            is_near = (
                squared_chord(vector, sphere_vector(other.latitude, other.longitude))
                <= max_chord**2
            )
            return other.micros.between(earliest, latest) & is_near

        return (
            probe_visits.select(
                "trip", "segment", *join_keys, explode("fixes").alias("fix")
            )
            .transform(with_cubes_in_reach, "cube", vector, max_chord, self._side_km)
            .withColumn(
                "slot", explode(sequence(self._slot(earliest), self._slot(latest)))
            )
            .join(
                visits.select(*_BUCKET_KEYS, col("trip").alias("other_trip"), "fixes"),
                [*_BUCKET_KEYS, *join_keys],
            )
            .filter((col("trip") != col("other_trip")) & exists("fixes", is_match))
            .groupBy("trip", "other_trip")
            .agg(count_distinct("segment", "fix.step").alias("matched"))
        )

    @property
    def _side_km(self) -> float:
        return max(_BUCKET_SIZE_FACTOR * self.km, 0.001)

    def _slot(self, micros: Column) -> Column:
        return floor(micros / (max(_BUCKET_SIZE_FACTOR * self.seconds, 1) * 1_000_000))


def _meets_match_threshold(
    fix_count: Column, min_points: int, min_share: float
) -> Column:
    return (fix_count >= min_points) & (fix_count >= min_share * col("points"))


def _find_candidate_pairs(
    visits: DataFrame, tolerance: _MatchTolerance, min_points: int, min_share: float
) -> DataFrame:
    """Return the pairs that would meet the threshold if every point of ``trip`` in a hot bucket also matched.

    A trip's hot buckets hold too few points to meet the threshold alone, so every true pair also matches
    elsewhere. Trips that only cross in a hot bucket are never paired, and other crossings miss the threshold.
    """
    trip_window = Window.partitionBy("trip")
    visit_count = col("crowd")
    fix_count = col("fixes")
    limit = col("limit")
    bucket_counts = materialize(
        visits.groupBy(*_BUCKET_KEYS)
        .agg(count("*").alias("crowd"))
        .filter(visit_count > _HOT_KEY_MIN_VISITS)
    )
    visits_with_counts = visits.join(
        broadcast_if_small(bucket_counts), _BUCKET_KEYS, "left"
    ).fillna(0, ["crowd"])
    baseline = F.max(
        when(
            _meets_match_threshold(col("as_crowded"), min_points, min_share),
            visit_count,
        )
    ).over(trip_window)
    limits = materialize(
        visits_with_counts.groupBy("trip", "crowd")
        .agg(F.sum(size("fixes")).alias("fixes"))
        .withColumn(
            "as_crowded", F.sum(fix_count).over(trip_window.orderBy(desc("crowd")))
        )
        .withColumn("points", F.sum(fix_count).over(trip_window))
        .withColumn("limit", _HOT_KEY_SKEW_FACTOR * baseline)
        .groupBy("trip", "points", "limit")
        .agg(
            F.sum(when(visit_count > limit, fix_count).otherwise(0)).alias(
                "at_busy_spots"
            )
        )
    )
    skewed_trips = limits.filter(col("at_busy_spots") > 0).select("trip", "limit")
    non_hot_visits = visits_with_counts.join(
        broadcast_if_small(skewed_trips), "trip", "left"
    ).filter(limit.isNull() | (visit_count <= limit))
    is_candidate = _meets_match_threshold(
        col("matched") + col("at_busy_spots"), min_points, min_share
    )
    return (
        tolerance.meetings(non_hot_visits, visits)
        .join(limits, "trip")
        .filter(is_candidate)
        .select("trip", "other_trip")
    )


def _count_matched_points(
    visits: DataFrame,
    candidates: DataFrame,
    trips: DataFrame,
    tolerance: _MatchTolerance,
) -> DataFrame:
    """Count the points of ``trip`` that match ``other_trip``, for pairs that are ``candidates`` in both directions.

    Only time slots around the shorter trip are checked, so a long trip isn't scanned once per candidate.
    """
    size_key = struct("points", "trip")
    mutual_pairs = materialize(
        candidates.join(trips, "trip")
        .groupBy(least("trip", "other_trip"), greatest("trip", "other_trip"))
        .agg(
            F.min(size_key).trip.alias("trip"), F.max(size_key).trip.alias("other_trip")
        )
        .filter(col("trip") != col("other_trip"))
        .select("trip", "other_trip")
    )
    paired_trips = materialize(
        mutual_pairs.select(
            explode(array("trip", "other_trip")).alias("trip")
        ).distinct()
    )
    visits = materialize(
        visits.join(broadcast_if_small(paired_trips), "trip", "left_semi")
    )
    pair_slots = (
        mutual_pairs.join(splittable(visits.select("trip", "slot").distinct()), "trip")
        .withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
        .select(
            "slot",
            stack(lit(2), "trip", "other_trip", "other_trip", "trip").alias(
                "trip", "other_trip"
            ),
        )
        .distinct()
    )
    return tolerance.meetings(
        visits.join(pair_slots, ["trip", "slot"]), visits, "other_trip"
    )


def _expand_duplicate_pairs(pairs: DataFrame, trips: DataFrame) -> DataFrame:
    """Expand pairs of representative trips to pairs of all their duplicates, each pair ordered by trip name.

    A few rows can fan out to many pairs, so the join is partitioned by a salt rather than by input size.
    """

    def num_salts(count_column: str) -> Column:
        return ceil(col(count_column) / _DUPLICATES_PER_SALT)

    id_columns = ["trip", "kept_trip"]
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = trips.select(
        *id_columns, explode(sequence(lit(0), num_salts("copies") - 1)).alias("b_salt")
    )
    join_condition = (col("b.kept_trip") == col("b_kept_trip")) & (
        col("salt") == col("b_salt")
    )
    expanded = (
        pairs.join(
            with_prefix(trips.select(*id_columns), "a_", id_columns),
            col("a.kept_trip") == col("a_kept_trip"),
        )
        .withColumn("salt", pmod(xxhash64("a_trip"), num_salts("b.copies")))
        .repartition(num_partitions, "b.kept_trip", "salt")
        .join(with_prefix(salted, "b_", id_columns), join_condition)
        .filter(
            (col("a_kept_trip") != col("b_kept_trip")) | (col("a_trip") < col("b_trip"))
        )
    )
    sides = [
        struct(col(f"{side}_trip").alias("trip"), f"{side}.matched", f"{side}.points")
        for side in "ab"
    ]
    a, b = least(*sides), greatest(*sides)
    columns = ["trip_a", "trip_b", "matched_a", "points_a", "matched_b", "points_b"]
    return expanded.select(
        a.trip, b.trip, a.matched, a.points, b.matched, b.points
    ).toDF(*columns)
