"""Column expressions for address fields and for reverse geocoder lookup strings and JSON replies."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from wayfold.functions.numbers import DECIMAL_PATTERN

ADDRESS_FIELDS = ("country", "state", "city", "suburb", "neighbourhood", "postcode")

_LOOKUP_PATTERN = rf"\A({DECIMAL_PATTERN}), ({DECIMAL_PATTERN})\z"
# An unterminated string matches to the end of the input; otherwise the regex would restart at each quote inside it.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VALUE_MARKER = "="


def city_or_town(city: Column, town: Column) -> Column:
    """Return ``city``, falling back to ``town`` if it is null. An empty string is not treated as missing."""
    return coalesce(city, town)


def address_columns(get_field: Callable[[str], Column] = col) -> dict[str, Column]:
    """Build the six address columns, using ``get_field`` to look up raw values (including ``town``) by name."""
    columns = {name: get_field(name) for name in ADDRESS_FIELDS}
    return columns | {"city": city_or_town(get_field("city"), get_field("town"))}


def format_lookup_text(latitude: Column, longitude: Column) -> Column:
    """Format coordinates as ``'latitude, longitude'``, with enough digits to round-trip both doubles."""
    return concat(latitude.cast("string"), lit(", "), longitude.cast("string"))


def parse_lookup_position(text: Column) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude`` from a lookup string. Both are null if it is malformed."""
    return {
        "latitude": regexp_extract(text, _LOOKUP_PATTERN, 1).try_cast("double"),
        "longitude": regexp_extract(text, _LOOKUP_PATTERN, 2).try_cast("double"),
    }


def parse_reply(body: Column) -> Column:
    """Parse the body of a geocoder reply for use with ``is_valid_reply`` and ``reply_address``.

    Plain ``from_json`` reformats numbers, treats ``true`` and ``"true"`` alike and ignores text after
    the first value. To avoid this, every string and number is rewritten as a string with a marker prefix,
    and the body is wrapped in an array ending in a sentinel that is only reached if the JSON is valid.
    """
    marked = regexp_replace(
        body, f"{_JSON_STRING}|{_JSON_NUMBER}", f'"{_VALUE_MARKER}$1$2"'
    )
    wrapped = concat(lit("["), marked, lit(',{"closing":true}]'))
    return from_json(
        wrapped,
        f"array<struct<`{_VALUE_MARKER}address`: string, closing: boolean>>",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_reply(reply: Column) -> Column:
    """Check whether the body parsed by ``parse_reply`` is exactly one valid JSON object."""
    is_valid = (
        (array_size(reply) == 2) & get(reply, 0).isNotNull() & get(reply, 1).closing
    )
    return coalesce(is_valid, lit(False))


def reply_address(reply: Column) -> Column:
    """Return the top-level ``address`` object of a ``parse_reply`` result, or null. Read it with ``address_value``."""
    address_json = get(reply, 0)[f"{_VALUE_MARKER}address"]
    schema = ", ".join(
        f"`{_VALUE_MARKER}{name}` string" for name in (*ADDRESS_FIELDS, "town")
    )
    return when(
        is_valid_reply(reply) & address_json.startswith("{"),
        from_json(address_json, schema, _STRICT_JSON_OPTIONS),
    )


def address_value(address: Column, name: str) -> Column:
    """Extract a string or number field, as written, from a ``reply_address`` result. Other types return null."""
    value = address[_VALUE_MARKER + name]
    return when(value.startswith(_VALUE_MARKER), substr(value, lit(2)))
