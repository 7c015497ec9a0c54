"""GPX parsing, checked against Python's XML parser on synthetic documents, many deliberately malformed."""

import random

import pytest

from tests import brute_force
from tests.builders import at, make_dataframe, read_table_rows, write_tables
from tests.compare import assert_same_rows
from wayfold.queries import jobs, recordings
from wayfold.sources import gpx

POINT = '<trkpt lat="1.5" lon="-2"><ele>3</ele><time>2023-05-01T10:00:00-05:00</time></trkpt>'
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def segment(points_xml: str) -> str:
    return f"<gpx><trk><trkseg>{points_xml}</trkseg></trk></gpx>"


def gpx_with_point_children(children_xml: str) -> str:
    return segment(f'<trkpt lat="1" lon="2">{children_xml}</trkpt>{POINT}')


DOCUMENTS = [
    f"{BYTE_ORDER_MARK}{DECLARATION}\r\n<!-- first --><?style none?>{segment(POINT * 2)}<!-- last -->\r\n",
    f'{DECLARATION}<!-- c --><!DOCTYPE gpx SYSTEM "absent.dtd">{segment(POINT)}',
    '<g:gpx xmlns:g="urn:made-up"><g:trk><g:trkseg><g:trkpt lat="1" lon="2"/></g:trkseg></g:trk></g:gpx>',
    f'<gpx xmlns="urn:x"><wpt lat="x"/><trk><trkseg/><trkseg>{POINT}</trkseg><trkseg>{POINT}</trkseg></trk></gpx>',
    f'<gpx><trk><trkseg>{POINT}</trkseg></trk><trk><trkseg><trkpt lat="99"/></trkseg></trk></gpx>',
    f"<gpx><trk/><trk><trkseg>{POINT}</trkseg></trk></gpx>",
    f"<gpx><trk><name><![CDATA[a & <b>]]></name><trkseg><!-- {POINT} --></trkseg></trk></gpx>",
    segment("<trkpt lon=' 180 ' lat='-9e1'/><trkpt lat=\"+.5\" lon=\"5.\"/>"),
    *(
        segment(f'{POINT}<trkpt lat="{value}" lon="2"/>')
        for value in ("", "1,5", "90.1", "NaN", "1d", "0x1p3")
    ),
    segment('<trkpt lat="1"/>'),
    *(
        gpx_with_point_children(f"<ele>{value}</ele>")
        for value in ("", "\n 7.5\t", "n/a", "Infinity", "1e999", "<![CDATA[4]]>")
    ),
    *(
        gpx_with_point_children(f"<time>{value}</time>")
        for value in ("\n 2023-05-01 10:00:00.1234567Z\n", "2023-02-30T10:00:00Z")
    ),
    gpx_with_point_children(
        "<extensions><extensions><ele>9</ele></extensions><time>2020-01-01T00:00:00Z</time></extensions>"
    ),
    "<gpx/>",
    "<gpx><rte><rtept lat='1' lon='2'/></rte></gpx>",
    "",
    "just a note",
    f"<html>{segment(POINT)}</html>",
    segment(POINT).replace("gpx", "kml"),
    f" {DECLARATION}{segment(POINT)}",
    *(
        segment(POINT) + suffix
        for suffix in ("text", "<more/>", segment(POINT), "</envelope>", "<")
    ),
    *(
        gpx_with_point_children(f"<name>{name}</name>")
        for name in ("a & b", "&nbsp;", "&amp; &#233;", "\x01")
    ),
    '<!DOCTYPE gpx [<!ENTITY a "me">]>'
    + segment(POINT).replace("<gpx>", '<gpx creator="&a;">'),
    f"<!DOCTYPE gpx [<!ENTITY two '&one;&one;'><!ENTITY one '{POINT}'>]>{segment('&two;')}",
    f"<!DOCTYPE gpx [<!ENTITY loop '&loop;'>]>{segment('&loop;')}",
    f"<!DOCTYPE gpx [junk]>{segment(POINT)}",
    *(
        f'<?xml version="1.0" {attrs}?>{segment(POINT)}'
        for attrs in ("encoding=UTF-8 junk", "standalone='yes' ")
    ),
    *(
        text
        for fragment in ("&#32;", "<![CDATA[ ]]>")
        for text in (segment(POINT) + fragment, fragment + segment(POINT))
    ),
    *(segment(POINT)[:length] for length in range(1, len(segment(POINT)), 7)),
]


def assert_parsed_like_python(spark, texts: list[str]) -> None:
    expected = {text: brute_force.read_gpx(text, text) for text in texts}
    parsed_df = gpx.parse_documents(
        make_dataframe(spark, [(text, at(0), text) for text in expected], "gpx_files")
    )
    assert_same_rows(
        parsed_df.select("file_path", "status"),
        [(text, status) for text, (status, _) in expected.items()],
    )
    assert_same_rows(
        gpx.explode_track_points(parsed_df),
        [point for _, points in expected.values() for point in points],
    )


def test_edge_case_documents_match_reference_parser(spark):
    assert_parsed_like_python(spark, DOCUMENTS)


def test_documents_with_random_deletions_match_reference_parser(spark):
    rng = random.Random(1)
    document = segment(POINT * 2)
    deletions = [
        (rng.randrange(len(document)), rng.choice([1, 1, 2, 5, 12])) for _ in range(500)
    ]
    assert_parsed_like_python(
        spark,
        [document[:start] + document[start + length :] for start, length in deletions],
    )


def test_pathological_documents_are_rejected_without_failing_the_job(spark):
    unclosed_tags = segment('<trkpt lat="1" lon="2"><ele>3</ele>' * 20_000)
    oversized_number = segment(f'<trkpt lat="{"1" * 100_000}x" lon="2"/>')
    nested_entities = "".join(f'<!ENTITY e{n + 1} "&e{n};&e{n};">' for n in range(40))
    billion_laughs = (
        f'<!DOCTYPE gpx [<!ENTITY e0 "{"ha" * 500}">{nested_entities}]>'
        + gpx_with_point_children("<name>&e40;</name>")
    )
    assert_parsed_like_python(
        spark, [unclosed_tags, oversized_number, billion_laughs, segment(POINT)]
    )


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "height").write_text("42")
    doctype = (
        f'<!DOCTYPE gpx [<!ENTITY height SYSTEM "{(tmp_path / "height").as_uri()}">]>'
    )
    text = doctype + gpx_with_point_children("<ele>&height;</ele>")
    assert (
        gpx.parse_documents(make_dataframe(spark, [("a", at(0), text)], "gpx_files"))
        .first()
        .status
        == "malformed"
    )


def test_sample_documents_match_reference_parser(spark, data_dir):
    documents = [
        brute_force.read_gpx(path, text)
        for path, _, text in read_table_rows(data_dir, "gpx_files")
    ]
    expected = [
        (*point[:3], seq, *point[3:])
        for _, points in documents
        for seq, point in enumerate(points)
    ]
    assert_same_rows(recordings.parse_gpx_documents(spark, data_dir), expected)


@pytest.mark.parametrize("odd", [False, True])
def test_validation_reports_all_files_and_quarantines_invalid_ones(
    spark, data_dir, tmp_path, odd
):
    if odd:
        name_templates = [
            "ñ {}.gpx",
            "{}gpx",
            "{}.GPX",
            "_{}.gpx",
            ".{}.gpx",
            "old/{}.gpx",
            "{}.gpx\n",
        ]
        files = [
            (f"data/01_raw/{template.format(n)}", at(0), text)
            for template in name_templates
            for n, text in enumerate(DOCUMENTS)
        ]
        data_dir = write_tables(tmp_path, gpx_files=files)
    expected_report, expected_quarantine = [], []
    for path, _, text in read_table_rows(data_dir, "gpx_files"):
        status, points = (
            brute_force.read_gpx(path, text)
            if brute_force.is_recording(path)
            else ("skipped", [])
        )
        counts = (
            (len(points), sum(point.time is None for point in points))
            if points
            else (None, None)
        )
        expected_report.append((path, status, len(text.encode()), *counts))
        if status not in ("ok", "skipped"):
            expected_quarantine.append((path, status, text))
    assert_same_rows(
        jobs.validate_track_files(spark, data_dir, str(tmp_path / "quarantine")),
        expected_report,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine/run-1")), expected_quarantine
    )
