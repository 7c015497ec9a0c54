"""Parse GPX documents into track points with Spark's built-in XML parser.

Only the first track of a document is read. Waypoints, routes, metadata and extensions are ignored.
"""

from contextlib import AbstractContextManager
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_xml,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    rtrim,
    struct,
    transform,
    when,
)

from wayfold.functions.clock import parse_timestamp
from wayfold.functions.geodesy import is_position
from wayfold.functions.numbers import parse_number
from wayfold.operators.frames import with_costly_column
from wayfold.session import session_settings

OK = "ok"
MALFORMED = "malformed"

_BYTES_PER_BATCH = 1 << 20

_POINT_SCHEMA = "struct<_lat: string, _lon: string, ele: string, time: string>"
_GPX_SCHEMA = (
    f"struct<trk: array<struct<trkseg: array<struct<trkpt: array<{_POINT_SCHEMA}>>>>>>"
)
# ``_VALUE`` and ``xs_any`` capture any text and sibling elements outside the GPX root.
_ENVELOPE_SCHEMA = f"gpx array<{_GPX_SCHEMA}>, _VALUE string, xs_any array<string>, envelope_end string, _corrupt_record string"

_WHITESPACE_PATTERN = r"[ \t\r\n]"
_EQUALS_PATTERN = rf"{_WHITESPACE_PATTERN}*={_WHITESPACE_PATTERN}*"
_XML_DECLARATION_PATTERN = (
    rf"""<\?xml{_WHITESPACE_PATTERN}+version{_EQUALS_PATTERN}(["'])1\.0\1(?:{_WHITESPACE_PATTERN}+encoding{_EQUALS_PATTERN}(["'])[A-Za-z][\w.-]*\2)?"""
    rf"""(?:{_WHITESPACE_PATTERN}+standalone{_EQUALS_PATTERN}(["'])(?:yes|no)\3)?{_WHITESPACE_PATTERN}*\?>"""
)
# A simple document has at most a byte-order mark, an XML declaration and whitespace around its root.
_SIMPLE_PROLOG_PATTERN = (
    rf"\A\x{{FEFF}}?(?:{_XML_DECLARATION_PATTERN})?{_WHITESPACE_PATTERN}*(?=<gpx[\s>])"
)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python workers to about 1 MB for actions inside the ``with`` block.

    By default Spark sends thousands of documents per batch, and a Python worker retains several times
    the memory of its largest batch.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BYTES_PER_BATCH}
    )


def parse_documents(documents: DataFrame, text: str = "file_text") -> DataFrame:
    """Parse each document, adding its ``status`` and, if that is ``'ok'``, its ``segments`` as arrays of points.

    The other statuses are ``'malformed'`` (not well-formed XML with a ``gpx`` root), ``'no_track'``,
    ``'no_points'`` and ``'bad_position'`` (a point has a missing or out-of-range latitude or longitude).
    An unparseable time or elevation becomes null and doesn't affect the status.
    """
    envelope = col("_envelope")
    track = col("_track")
    segments = col("segments")
    is_well_formed = (
        (array_size(envelope.gpx) == 1)
        & envelope.envelope_end.isNotNull()
        & envelope.xs_any.isNull()
        & coalesce(envelope["_VALUE"], envelope["_corrupt_record"]).isNull()
    )
    points = flatten(segments)
    status = (
        when(~is_well_formed.eqNullSafe(True), MALFORMED)
        .when(track.isNull(), "no_track")
        .when(points.isNull() | (array_size(points) == 0), "no_points")
        .when(
            ~forall(points, lambda point: is_position(point.latitude, point.longitude)),
            "bad_position",
        )
        .otherwise(OK)
    )
    return (
        with_costly_column(
            documents,
            "_envelope",
            from_xml(_wrap_in_envelope(col(text)), _ENVELOPE_SCHEMA),
        )
        .withColumn("_track", get(get(envelope.gpx, 0).trk, 0))
        .transform(
            with_costly_column, "segments", transform(track.trkseg, _parse_segment)
        )
        .withColumn("status", status)
        .select(
            *documents.columns,
            "status",
            when(col("status") == OK, segments).alias("segments"),
        )
    )


def explode_track_points(parsed_df: DataFrame, with_seq: bool = False) -> DataFrame:
    """Explode the ``'ok'`` documents from ``parse_documents`` into one row per point, with ``file_path`` as ``trip``.

    ``segment`` is the zero-based segment index, counting empty segments, and ``step`` is the point's index
    within its segment. If ``with_seq`` is set, ``seq`` is the point's index within the whole track.
    """
    indexed_points = transform(
        "segments",
        lambda points, segment: transform(
            points,
            lambda point, step: struct(
                segment.alias("segment"), step.alias("step"), point.alias("point")
            ),
        ),
    )
    return parsed_df.select(
        "file_path", posexplode(flatten(indexed_points)).alias("seq", "numbered")
    ).select(
        col("file_path").alias("trip"),
        col("numbered.segment").cast("long").alias("segment"),
        col("numbered.step").cast("long").alias("step"),
        *([col("seq").cast("long")] if with_seq else []),
        "numbered.point.*",
    )


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the root in an envelope element, since ``from_xml`` validates neither the root name nor trailing content.

    ``from_xml`` doesn't support DTDs either, so the rare non-simple document is preprocessed with Expat.
    """
    text = make_valid_utf8(text)
    is_simple = text.rlike(_SIMPLE_PROLOG_PATTERN) & rtrim(
        text, lit(" \t\r\n")
    ).endswith("</gpx>")
    expat_root = arrow_udf(_bare_roots, "string")(when(~is_simple, text))
    root = coalesce(expat_root, regexp_replace(text, _SIMPLE_PROLOG_PATTERN, ""))
    return concat(
        lit("<envelope>"), root, lit("<envelope_end>.</envelope_end></envelope>")
    )


def _bare_roots(documents: pa.Array) -> pa.Array:
    texts = (document.as_py() for document in documents)
    return pa.array(
        [text and _extract_root_element(text) for text in texts], pa.string()
    )


def _extract_root_element(document: str) -> str:
    """Return the root element with its namespace prefix stripped and entities expanded, or ``""`` if malformed.

    Expat limits internal entity expansion. External entities are never fetched and cause a parse error.
    """
    parts, root_prefix = [], []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        if not root_prefix:
            root_prefix.append("".join(name.rpartition(":")[:2]))
        attributes_xml = "".join(
            f" {key}={quoteattr(value)}" for key, value in attributes.items()
        )
        parts.append(f"<{name.removeprefix(root_prefix[0])}{attributes_xml}>")

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: parts.append(
        f"</{name.removeprefix(root_prefix[0])}>"
    )
    parser.CharacterDataHandler = lambda text: parts.append(escape(text))
    parser.ExternalEntityRefHandler = lambda *_: False
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return ""
    return "".join(parts)


def _parse_segment(segment: Column) -> Column:
    return transform(
        coalesce(segment.trkpt, array()),
        lambda point: struct(
            parse_timestamp(point.time).alias("time"),
            parse_number(point["_lat"]).alias("latitude"),
            parse_number(point["_lon"]).alias("longitude"),
            parse_number(point.ele).alias("elevation"),
        ),
    )
