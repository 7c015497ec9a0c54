"""Round-trip tests for WARC archives, and capture index tests against an in-memory sort."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from tests.llm.samples import sort_rows, random_text
from wayfold.llm.captures import capture_histories, merge_runs, url_key
from wayfold.llm.warc import read_archives, read_crawl, resolve_revisits, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic page whose content mimics the end of its WARC record and the start of another.
HTML_WITH_WARC_HEADERS = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00"
    * 3
)


def test_round_trip_with_revisits(spark, tmp_path, as_if_large):
    texts = [
        (7, HTML_WITH_WARC_HEADERS),
        (3, HTML_WITH_WARC_HEADERS),
        (3, HTML_WITH_WARC_HEADERS),
        (None, HTML_WITH_WARC_HEADERS),
        (8, "x" * 99),
        (9, "x" * 99),
        (10, "é" * 50),
    ]
    texts += [
        (-1, "é" * 50),
        (11, None),
        (12, ""),
        (13, random_text(1, 200_000)),
        (None, "y" * 200),
        (None, "y" * 200),
    ]
    rows = [
        (page_id, None if page_id == 11 else f"http://example.org/{page_id}\r\nü", html)
        for page_id, html in texts
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"digest": lit(1), "row": lit(1), "date": lit(1)}
    )
    archive_dir = tmp_path / "my archives"
    write_archives(pages_df.coalesce(2), str(archive_dir), file_bytes=1000)
    (archive_dir / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")

    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    assert sort_rows(
        (row.page_id, row.payload.decode()) for row in records
    ) == sort_rows((page_id, html or "") for page_id, html in texts)
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {7: 3, None: 3, 10: -1}
    assert {"about:blank", "http://example.org/7%0D%0A%C3%BC"} < {
        row.url for row in records
    }
    for row in records:
        record = gzip.decompress(
            (archive_dir / row.file).read_bytes()[row.offset : row.offset + row.length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record
        assert row.payload_bytes == len(row.payload) and (row.payload in record) == (
            row.record_type == "response"
        )


@pytest.mark.parametrize(
    "value, date",
    [
        (
            "timestamp '2023-11-05 01:30:00.25-05:00'",
            datetime(2023, 11, 5, 6, 30, 0, 250_000),
        ),
        ("'2023-11-05T08:30:00+02:00'", datetime(2023, 11, 5, 6, 30)),
        ("'2023-03-12 02:30:00'", datetime(2023, 3, 12, 2, 30)),
        ("'last week'", datetime(1970, 1, 1)),
        ("array(2023)", datetime(1970, 1, 1)),
    ],
)
def test_record_timestamps_are_utc_regardless_of_input_type(
    spark, tmp_path, as_if_large, value, date
):
    write_archives(
        spark.createDataFrame([(1, "a", "")], PAGE_SCHEMA).withColumn(
            "fetched_at", expr(value)
        ),
        str(tmp_path),
    )
    assert [
        row.fetched_at for row in read_archives(spark, str(tmp_path)).collect()
    ] == [date]


def test_truncated_archive_raises(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, "a", random_text(1, 100))], PAGE_SCHEMA),
        str(tmp_path),
    )
    [archive] = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_capture_history_of_hot_url_across_many_partitions(spark, tmp_path):
    start = datetime(2023, 3, 12, 2, 30)
    rows = [
        (
            i % 290 - 5,
            f"http://site{i % 7 * (i % 2)}.example/",
            str(i),
            start + timedelta(seconds=i * 37 % 50 / 4),
        )
        for i in range(300)
    ]
    rows += rows[:3]
    write_archives(
        spark.createDataFrame(rows, f"{PAGE_SCHEMA}, fetched_at timestamp_ntz"),
        str(tmp_path),
    )
    index = capture_histories(
        read_archives(spark, str(tmp_path)), part_rows=20, run_rows=16
    )
    index = index.orderBy("position").collect()
    assert [row.position for row in index] == list(range(303))
    assert [(row.url, row.fetched_at, row.page_id) for row in index] == sorted(
        (url, ts, page_id) for page_id, url, _, ts in rows
    )
    capture_counts = Counter(row.url for row in index).values()
    assert [row.capture_number for row in index] == [
        n + 1 for count in capture_counts for n in range(count)
    ]


def test_url_keys(spark):
    expected = {
        "https://www.Example.com/a/?y=1&x#z": "com,example)/a?x&y=1",
        "http://example.com:80": "com,example)/",
        "http://me@m.example.com:8080/A/b.html?": "com,example,m:8080)/a/b.html",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert (
        resolve_revisits(
            capture_histories(read_archives(spark, str(tmp_path)))
        ).collect()
        == []
    )


def make_crawler_record(
    record_type: str, number: int, block: bytes, extra_headers: str = ""
) -> bytes:
    """Build a synthetic crawler-style WARC 1.0 record with mixed header casing, a folded header and a SHA-1 digest."""
    headers = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID:\r\n\t<urn:x:{number}>\r\n{extra_headers}"
        f"WARC-Target-URI: <http://example.com/a b>\r\nWARC-Date: 2024-01-0{number}T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:{'A' * 32}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def test_crawler_archives_merge_into_one_capture_history(spark, tmp_path):
    assert read_crawl(spark, str(tmp_path)).collect() == []
    headers = b"HTTP/1.1 200 OK\r\n\r\n"
    body = b"\xff\r\n\r\nbody"
    archives = {
        "b 1%.warc.gz": [
            make_crawler_record("request", 2, b"GET / HTTP/1.1"),
            make_crawler_record("response", 3, headers + body),
        ],
        "a.warc.gz": [
            make_crawler_record("revisit", 4, headers, "WARC-Refers-To: <urn:x:3>\r\n"),
            make_crawler_record("revisit", 5, headers),
        ],
        "other.txt.gz": [b"no archive"],
    }
    for name, records in archives.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))
    history = (
        resolve_revisits(capture_histories(read_crawl(spark, str(tmp_path))))
        .orderBy("position")
        .collect()
    )
    assert {row.url_key for row in history} == {"com,example)/a%20b"}
    assert [
        (row.capture_number, row.record_type, row.payload, row.payload_digest)
        for row in history
    ] == [
        (1, "response", body, hashlib.sha256(body).hexdigest()),
        (2, "revisit", body, hashlib.sha256(body).hexdigest()),
        (3, "revisit", None, None),
    ]


def test_read_crawl_recurses_into_subdirectories(spark, tmp_path):
    names = ["a.warc.gz", "segment=1/warc é/a.warc.gz", "two/a.warc.gz"]
    for number, name in enumerate(names, 1):
        archive = tmp_path / "my crawl" / name
        archive.parent.mkdir(parents=True)
        archive.write_bytes(
            gzip.compress(
                make_crawler_record(
                    "response", number, b"HTTP/1.1 200 OK\r\n\r\n" + name.encode()
                )
            )
        )
    records_df = read_crawl(spark, f"{tmp_path}/my crawl/")
    assert sort_rows(records_df.select("file", col("payload").cast("string"))) == list(
        zip(names, names)
    )


def test_chunked_response_matches_unchunked_payload_and_digest(spark, tmp_path):
    body = b"one\r\n0\r\n\r\nand two"
    chunks = b"A;note=1\r\n%b\r\n7\r\n%b\r\n0\r\nExpires: never\r\n\r\n" % (
        body[:10],
        body[10:],
    )
    plain, chunked = (
        b"HTTP/1.1 200 OK\r\n%b\r\n" % line
        for line in (b"", b"transfer-encoding: Chunked\r\n")
    )
    truncated = chunks[:15]
    payloads = {
        chunked + chunks: body,
        chunked + body: body,
        chunked + truncated: truncated,
        plain + chunks: chunks,
    }
    records = (
        make_crawler_record("response", number, block)
        for number, block in enumerate(payloads, 1)
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result = (
        read_crawl(spark, str(tmp_path))
        .orderBy("offset")
        .select("payload", "payload_digest")
        .collect()
    )
    assert result == [
        (payload, hashlib.sha256(payload).hexdigest()) for payload in payloads.values()
    ]


def test_gzip_member_with_multiple_records_raises(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            make_crawler_record("warcinfo", 1, b"")
            + make_crawler_record("response", 2, b"")
        )
    )
    with pytest.raises(PythonException, match="exactly one record"):
        read_crawl(spark, str(tmp_path)).collect()
