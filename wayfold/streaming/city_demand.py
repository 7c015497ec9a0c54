"""Trip starts per city and hour, counted while the trips are in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from wayfold.functions import clock
from wayfold.operators.frames import keep_first, union_by_name
from wayfold.operators.places import PlaceIndex
from wayfold.scratch import materialize
from wayfold.sources.keyed_table import KeyedTable
from wayfold.streaming.clean_fixes import CleanFixes

_FIX_FIELDS = ("time", "latitude", "longitude")
_GROUP_KEY = ["city", "hour_start"]
_MEMBER_KEY = ["hour_start", "city", "trip"]
_GROUP_SCHEMA = "city string, hour_start timestamp_ntz"
_ORIGIN_SCHEMA = f"trip string, time timestamp_ntz, latitude double, longitude double, {_GROUP_SCHEMA}"


class CityDemand(CleanFixes):
    """Maintains trip counts grouped by the city and hour of each trip's earliest fix.

    A late fix can move a trip's origin to another hour or city. Counts are then recomputed for both
    the old and the new group, and empty groups are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, place_index: PlaceIndex):
        super().__init__(spark, folder)
        self._index = place_index
        self._origins = KeyedTable(spark, f"{folder}/origins", _ORIGIN_SCHEMA, ["trip"])
        self._members = KeyedTable(
            spark, f"{folder}/members", f"{_GROUP_SCHEMA}, trip string", _MEMBER_KEY
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", f"{_GROUP_SCHEMA}, trips bigint", _GROUP_KEY
        )

    def update(self, new_fixes_df: DataFrame, period_fixes_df: DataFrame) -> None:
        changed_origins_df = materialize(
            self._moved_origins(new_fixes_df, self._origins.read(like=new_fixes_df))
        )
        new_members_df = changed_origins_df.select(*_GROUP_KEY, "trip")
        old_members_df = changed_origins_df.filter(col("before").isNotNull()).select(
            "before.*", "trip"
        )
        affected_groups_df = (
            union_by_name(new_members_df, old_members_df).select(*_GROUP_KEY).distinct()
        )

        # Upsert origins last: once they are stored, a retry detects no changes and would skip the other updates.
        self._members.upsert(new_members_df, replacing=old_members_df)
        counts_df = (
            self._members.read(like=affected_groups_df)
            .groupBy(*_GROUP_KEY)
            .agg(count("*").alias("trips"))
        )
        self._counts.upsert(counts_df, replacing=affected_groups_df)
        self._origins.upsert(changed_origins_df.drop("before"))

    def result(self) -> DataFrame:
        return self._counts.read()

    def _moved_origins(
        self, new_fixes_df: DataFrame, origins_df: DataFrame
    ) -> DataFrame:
        """Return the origins of trips that are new or now start earlier, with the previous origin in ``before``."""
        earliest_df = keep_first(
            new_fixes_df.select("trip", *_FIX_FIELDS), ["trip"], _FIX_FIELDS
        )
        joined_df = earliest_df.join(
            origins_df.select(
                "trip", struct(*_FIX_FIELDS, *_GROUP_KEY).alias("before")
            ),
            "trip",
            "left",
        )
        is_earlier = struct(*_FIX_FIELDS) < struct(
            *(f"before.{name}" for name in _FIX_FIELDS)
        )
        changed_origins_df = self._index.locate(
            joined_df.filter(col("before").isNull() | is_earlier), ["city"]
        )
        return changed_origins_df.withColumn(
            "hour_start", clock.floor_time(col("time"), clock.HOUR)
        )
