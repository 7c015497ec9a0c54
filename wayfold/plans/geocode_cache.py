"""Persistent cache of reverse-geocoded addresses, keyed by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.operators.replies import (
    STATUS_OK,
    REPLY_ORDER,
    SavedAddresses,
    parse_replies,
)
from wayfold.scratch import cached
from wayfold.sources.keyed_table import KeyedTable
from wayfold.sources.layers import ADDRESS_SCHEMA
from wayfold.sources.tables import SCHEMAS

_CACHE_SCHEMA = (
    f"lat_lon string, reply_id bigint, fetched_at timestamp_ntz, {ADDRESS_SCHEMA}"
)
_FAILED_SCHEMA = f"{SCHEMAS['geocoder_replies']}, status string"


class GeocodeCache:
    """Cache of the latest successful geocoder reply for each lookup key.

    Attributes:
        addresses: One row per ``lat_lon``.
        failed: Replies that contained no address, with their ``status``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.addresses = KeyedTable(
            spark, f"{folder}/addresses", _CACHE_SCHEMA, ["lat_lon"]
        )
        self.failed = KeyedTable(
            spark, f"{folder}/failed", _FAILED_SCHEMA, ["reply_id"]
        )

    def locate(
        self, rows: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS, prefix: str = ""
    ) -> DataFrame:
        """Look up addresses using the cache contents at call time. Implements ``AddressSource``."""
        return SavedAddresses(self.addresses.read()).locate(rows, fields, prefix)

    def merge(self, replies: DataFrame) -> None:
        """Upsert a batch of replies idempotently. Failed or stale replies never overwrite a cached address."""
        is_success = col("status") == STATUS_OK
        with cached(
            parse_replies(replies).withColumn(
                "reply_json", when(~is_success, col("reply_json"))
            )
        ) as parsed:
            self.failed.upsert(parsed.filter(~is_success).drop(*ADDRESS_FIELDS))
            candidates = parsed.filter(is_success).select(
                "lat_lon", "reply_id", "fetched_at", *ADDRESS_FIELDS
            )
            self.addresses.upsert(self.addresses.newer(candidates, REPLY_ORDER))
