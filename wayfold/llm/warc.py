"""Write and read web archives (WARC 1.1), with one gzip member per record.

Tasks access the archives directly, so the folder must be on a file system that both Spark and PyArrow
support, such as HDFS or a shared mount. Each task attempt writes its own files, and only those listed in
the manifest, which Spark commits, are read back. This makes failed or retried tasks safe.
"""

import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    sha2,
    struct,
    substr,
    timestamp_seconds,
    to_csv,
    to_json,
    when,
)

from wayfold.llm.batches import map_stream
from wayfold.llm.corpus import join_lookup, nulls_last, null_to_empty
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize_to_parquet
from wayfold.sources import files

_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_UTC_OPTIONS = {"timeZone": "UTC"}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": _DATE_FORMAT,
    "timestampNTZFormat": _DATE_FORMAT,
    **_UTC_OPTIONS,
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_SHA256_PATTERN = re.compile("sha256:([0-9a-f]{64})")
_CHUNKED_HEADER_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_MANIFEST_SCHEMA = "file string, records long, bytes long"
_RECORD_SCHEMA = (
    "file string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "fetched_at string, refers_to_record string, payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is a response,
    and the others are revisits of it. Rows that tie for the lowest id, such as duplicate rows, are all
    responses, and null ids sort last. Null html is treated as empty, and payloads are never truncated.

    The UTC record date comes from ``fetched_at``: a timestamp, a timestamp string, or epoch seconds. Times
    without a zone are treated as UTC, and missing or unparseable ones default to the Unix epoch. A null URL
    becomes ``about:blank``, and characters not allowed in a header are percent-encoded. Empty input produces
    an empty manifest.
    """
    spark = pages.sparkSession
    fetched_at = col("fetched_at") if "fetched_at" in pages.columns else lit(0)
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        _format_record_date(fetched_at).alias("date"),
        sha2(null_to_empty("html"), 256).alias("digest"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    dedup_candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
    first_capture = F.min(
        struct(nulls_last("page_id"), "page_id", "url", "date")
    ).alias("first")
    originals = (
        dedup_candidates.groupBy("digest")
        .agg(first_capture, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    originals = materialize_to_parquet(
        originals.select("digest", "first.page_id", "first.url", "first.date"),
        "originals",
    )

    is_revisit = col("page_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("row.page_id")
    )
    original_columns = (
        when(is_revisit, col(name)).alias(f"original_{name}")
        for name in ("page_id", "url", "date")
    )
    records = join_lookup(captures, originals, digest=col("digest")).select(
        "row.*", *original_columns
    )
    files.make_folder(spark, folder)
    write_files = partial(_write_files, files.to_arrow_uri(spark, folder), file_bytes)
    map_stream(records, write_files, _MANIFEST_SCHEMA, size=256).write.parquet(
        f"{folder}/manifest"
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record, with the ``file``, ``offset`` and ``length`` of its gzip member.

    Responses are validated against their digest, and a corrupt or truncated archive raises an error. Revisits
    have a null ``payload`` and ``payload_bytes``. If ``payloads`` is false, ``payload`` is always null.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.escape_glob(f"{folder}/manifest")
    )
    return _read_listed_archives(manifest, folder, payloads)


def read_crawl(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Like ``read_archives``, but recursively read all of a crawler's ``*.warc.gz`` files under ``folder``.

    Only responses and revisits are returned. The payload is the HTTP body, de-chunked if its chunks are
    well-formed but not decompressed. Its digest is SHA-256 regardless of the crawler's algorithm. An archive
    that isn't compressed per record raises an error.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    listing = reader.load(files.escape_glob(folder), "binaryFile")
    relative_path = substr(
        "path", lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2)
    )
    archives = listing.select(relative_path.alias("file"), col("length").alias("bytes"))
    return _read_listed_archives(archives, folder, payloads)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its original response, and add that response's page id as ``refers_to``.

    Both are null if the response is missing from ``records``.
    """
    original_struct = struct(
        "page_id", "payload_digest", "payload_bytes", "payload"
    ).alias("original")
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"), original_struct
    ).distinct()
    revisits = records.filter(col("record_type") == "revisit").join(
        splittable(originals), "refers_to_record", "left"
    )
    payload_columns = {
        name: col("original")[name] for name in ("payload_bytes", "payload")
    }
    payload_columns["payload_digest"] = coalesce(
        "payload_digest", "original.payload_digest"
    )
    resolved = revisits.withColumns(payload_columns).select(
        *records.columns, col("original.page_id").alias("refers_to")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _format_record_date(fetched_at: Column) -> Column:
    """Format a WARC date via JSON, which unlike a cast accepts any type, ignores the session time zone and never fails."""
    time_json = to_json(struct(fetched_at.alias("time")), _TIMESTAMP_OPTIONS)
    timestamp = coalesce(
        from_json(time_json, "time timestamp", _UTC_OPTIONS)["time"],
        timestamp_seconds(lit(0)),
    )
    return to_csv(struct(timestamp), _TIMESTAMP_OPTIONS)


def _capture_headers(
    page_id: int | None, url: str, date: str, digest: str
) -> tuple[str, str, str]:
    """Return a capture's deterministic record id, target URI and date."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {date} {digest} {url}")
    return f"<{record_id.urn}>", quote(url, safe=string.punctuation), date


def _serialize_record(
    page_id: int | None, url: str, date: str, digest: str, payload: bytes, *original
) -> bytes:
    is_revisit = original[0] is not None
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    headers |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
        _capture_headers(page_id, url, date, digest),
    )
    if page_id is not None:
        headers["WARC-Page-ID"] = page_id
    if is_revisit:
        names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Profile",
        )
        headers |= zip(names, (*_capture_headers(*original, digest), _REVISIT_PROFILE))
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_files(uri: str, file_bytes: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    file_system, folder = FileSystem.from_uri(uri)
    members = (
        zlib.compress(_serialize_record(*row), level=4, wbits=_GZIP_WBITS)
        for row in rows
    )
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        size = 0
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for member in itertools.chain([first_member], members):
                stream.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= file_bytes:
                    break
        yield name, record_count, size


def _read_listed_archives(
    archives: DataFrame, folder: str, payloads: bool
) -> DataFrame:
    read_files = partial(
        _read_files, files.to_arrow_uri(archives.sparkSession, folder), payloads
    )
    partitioned_by_file = archives.repartitionByRange(
        max(archives.count(), 1), "file"
    ).select("file", "bytes")
    records = map_stream(partitioned_by_file, read_files, _RECORD_SCHEMA, size=256)
    return records.withColumn("fetched_at", col("fetched_at").cast("timestamp_ntz"))


def _members(stream: BinaryIO, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in the first ``size`` bytes."""
    offset, pending = 0, b""
    while offset < size:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = pending or stream.read(1 << 14)
            if not chunk:
                raise EOFError(f"An archive is cut off in the record at byte {offset}.")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its headers, keyed by lowercase name, and its content block."""
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }
    if lines[0] == "WARC/1.0" and "warc-target-uri" in headers:
        headers["warc-target-uri"] = headers["warc-target-uri"].strip("<>")
    content_length = int(headers["content-length"])
    if len(rest) < content_length or rest[content_length:].strip():
        raise ValueError(
            f"The gzip member of {headers['warc-record-id']} doesn't hold exactly one record."
        )
    return headers, rest[:content_length]


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Other bodies are returned as is, since some crawlers de-chunk but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return body


def _parse_capture(headers: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    http_headers, _, body = block.partition(_BLANK_LINE)
    payload = (
        _decode_chunked_body(body)
        if _CHUNKED_HEADER_PATTERN.search(http_headers)
        else body
    )
    is_response = headers["warc-type"] == "response"
    declared_digest = _SHA256_PATTERN.fullmatch(headers.get("warc-payload-digest", ""))
    digest = (
        hashlib.sha256(payload).hexdigest()
        if is_response
        else declared_digest and declared_digest[1]
    )
    # Crawlers differ in whether they hash a chunked body before or after decoding it.
    if (
        declared_digest
        and declared_digest[1] != digest
        and declared_digest[1] != hashlib.sha256(body).hexdigest()
    ):
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} doesn't match its digest."
        )
    return (
        headers["warc-record-id"],
        headers["warc-type"],
        int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        quote(headers["warc-target-uri"], safe=string.punctuation),
        headers["warc-date"],
        headers.get("warc-refers-to"),
        digest,
        len(payload) if is_response else None,
        payload if is_response and with_payload else None,
    )


def _read_files(uri: str, payloads: bool, archives: Iterable[tuple]) -> Iterator[tuple]:
    file_system, folder = FileSystem.from_uri(uri)
    for name, size in archives:
        with file_system.open_input_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for offset, length, record in _members(stream, size):
                headers, block = _split_record(record)
                if headers["warc-type"] in ("response", "revisit"):
                    yield name, offset, length, *_parse_capture(
                        headers, block, payloads
                    )
