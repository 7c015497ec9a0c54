"""Address lookup from saved geocoder replies, to avoid duplicate requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from wayfold.functions import addresses
from wayfold.functions.addresses import ADDRESS_FIELDS
from wayfold.operators.frames import keep_last, with_costly_column, with_prefix
from wayfold.operators.sizing import splittable
from wayfold.operators.trips import get_trip_endpoints

STATUS_OK = "ok"
REPLY_ORDER = ("fetched_at", "reply_id")

_POSITION_COLUMNS = ["latitude", "longitude"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply and add its six address fields and a ``status`` column.

    The status is ``'unreadable'`` if the body is not a single JSON object, ``'no_address'`` if it has no
    ``address`` object, and ``'ok'`` otherwise.
    """
    reply = col("_reply")
    address = col("_address")
    status = (
        when(address.isNotNull(), STATUS_OK)
        .when(addresses.is_valid_reply(reply), "no_address")
        .otherwise("unreadable")
    )
    fields = addresses.address_columns(
        lambda name: addresses.address_value(address, name)
    )
    return (
        with_costly_column(replies, "_reply", addresses.parse_reply(col("reply_json")))
        .transform(with_costly_column, "_address", addresses.reply_address(reply))
        .withColumns({"status": status, **fields})
        .drop("_reply", "_address")
    )


class SavedAddresses:
    """Looks up the latest saved address by exact coordinate match.

    ``valid_replies`` holds successful replies from ``parse_replies``, or the entries of a ``GeocodeCache``.
    """

    def __init__(self, valid_replies: DataFrame):
        lookup = valid_replies.withColumns(
            addresses.parse_lookup_position(col("lat_lon"))
        )
        self._latest = keep_last(
            lookup.select(*_POSITION_COLUMNS, *REPLY_ORDER, *ADDRESS_FIELDS),
            _POSITION_COLUMNS,
            REPLY_ORDER,
        )

    def locate(
        self, df: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS, prefix: str = ""
    ) -> DataFrame:
        """Add ``<prefix><field>`` columns to ``df`` from the matching reply, or nulls if there is no match."""
        lookup = with_prefix(
            self._latest.select(*_POSITION_COLUMNS, *fields),
            prefix,
            [*_POSITION_COLUMNS, *fields],
        )
        joined = df.join(
            splittable(lookup), [prefix + name for name in _POSITION_COLUMNS], "left"
        )
        return joined.select(*df.columns, *(prefix + name for name in fields))


def geocode_from_replies(points: DataFrame, replies: DataFrame) -> DataFrame:
    """Geocode each trip's origin and destination using the latest successful reply for those exact coordinates."""
    saved_addresses = SavedAddresses(
        parse_replies(replies).filter(col("status") == STATUS_OK)
    )
    return saved_addresses.locate(
        get_trip_endpoints(points, _POSITION_COLUMNS), ["reply_id", *ADDRESS_FIELDS]
    )


def pending_requests(points: DataFrame, replies: DataFrame) -> DataFrame:
    """Return endpoint positions lacking a successful reply, with lookup text and counts of trips and failed replies."""
    endpoints = (
        get_trip_endpoints(points, _POSITION_COLUMNS)
        .groupBy(*_POSITION_COLUMNS)
        .agg(count_distinct("trip").alias("trips"))
    )
    by_position = _parse_replies_with_position(replies).groupBy(*_POSITION_COLUMNS)
    reply_stats = by_position.agg(
        bool_or(col("status") == STATUS_OK).alias("answered"),
        count("*").alias("replies"),
    )
    return (
        endpoints.join(reply_stats, _POSITION_COLUMNS, "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(
            *_POSITION_COLUMNS,
            addresses.format_lookup_text(col("latitude"), col("longitude")).alias(
                "lat_lon"
            ),
            "trips",
            coalesce("replies", lit(0)).alias("failed_replies"),
        )
    )


def _parse_replies_with_position(replies: DataFrame) -> DataFrame:
    return parse_replies(replies).withColumns(
        addresses.parse_lookup_position(col("lat_lon"))
    )
