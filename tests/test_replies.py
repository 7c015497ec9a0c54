"""Tests for geocoder reply parsing and the geocode cache. Replies are synthetic and many are deliberately malformed."""

from tests.builders import at, make_dataframe, read_table_rows
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from wayfold.operators.replies import parse_replies
from wayfold.plans.geocode_cache import GeocodeCache
from wayfold.queries import addresses

CITY_BY_REPLY = {
    '{"address": {"city": "A \\"b\\" \\u00e9\\\\ 12 "}}': 'A "b" é\\ 12 ',
    ' {"address":{"city":"=x"}}\n': "=x",
    '{"address": {"city": "", "town": "T"}}': "",
    '{"address": {"city": null, "town": "T"}}': "T",
    '{"address": {"city": "A", "city": "B"}}': "B",
    '{"address": {"city": "A", "city": null}}': None,
    '{"address": 5, "address": {"city": "B"}}': "B",
    '{"\\u0061ddress": {"city": "escaped key"}}': "escaped key",
    '{"address": {"city": 1.50}}': "1.50",
    '{"address": {"city": -1E+3}}': "-1E+3",
    '{"address": {"city": "true"}}': "true",
    '{"address": {"city": true}}': None,
    '{"address": {"city": {"city": "inner"}}}': None,
    '{"address": {"City": "A", "village": "V"}, "city": "outside"}': None,
    '{"padding": "' + "\\n" * 40_000 + '", "address": {"city": "far in"}}': "far in",
}
REPLIES_WITHOUT_ADDRESS = [
    "{}",
    '{"address": null}',
    '{"address": "{\\"city\\": \\"text\\"}"}',
    '{"address": [{"city": "A"}]}',
    '{"address": {"city": "A"}, "address": 5}',
    '{"result": {"address": {"city": "A"}}}',
    '{"closing": true}',
]
INVALID_REPLIES = [
    None,
    "",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"address": {}}]',
    '{"address": {}} trailing',
    '{"address": {}}, {"closing": true}]',
    '{"address": {}}{"address": {}}',
    '{"address": {}}, {}',
    '{"address": {"city": "A",}}',
    '{"address": {"city": "A"}',
    '{"address": {"city": "A}}',
    '{"address": {}} "',
    '{"address": {"city": "' + '\\"' * 100_000,
    "{'address': {}}",
    '{"address": {"postcode": 0123}}',
    '{"address": {"postcode": NaN}}',
    '{"address": {12: "A"}}',
]


def test_parse_replies_requires_single_valid_json_object(spark):
    expected = [
        *((body, "ok", city) for body, city in CITY_BY_REPLY.items()),
        *((body, "no_address", None) for body in REPLIES_WITHOUT_ADDRESS),
        *((body, "unreadable", None) for body in INVALID_REPLIES),
    ]
    replies_df = make_dataframe(
        spark, [(0, "1, 2", at(0), body) for body, *_ in expected], "geocoder_replies"
    )
    assert_same_rows(
        parse_replies(replies_df).select("reply_json", "status", "city"), expected
    )


def test_pending_request_keys_round_trip_to_coordinates(spark, data_dir, awkward_dir):
    for folder in (data_dir, awkward_dir):
        pending_df = addresses.pending_geocode_requests(spark, folder)
        assert_matches_reference_sql(
            pending_df.drop("lat_lon"), folder, "unanswered_positions"
        )
        for row in (
            pending_df.collect() + addresses.coordinate_key(spark, folder).collect()
        ):
            assert tuple(map(float, row.lat_lon.split(", "))) == (
                row.latitude,
                row.longitude,
            )


def test_cache_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    replies = read_table_rows(awkward_dir, "geocoder_replies")
    cache = GeocodeCache(spark, str(tmp_path))
    for batch in (replies[2:], replies[:2], replies[2:]):
        cache.merge(make_dataframe(spark, batch, "geocoder_replies"))
    assert_matches_reference_sql(
        cache.addresses.read(), awkward_dir, "merge_geocode_cache"
    )
    statuses = [
        (row["reply_id"], row["status"])
        for row in run_reference_sql(awkward_dir, "parse_geocoder_replies")
    ]
    assert_same_rows(
        cache.failed.read().select("reply_id", "status"),
        [row for row in statuses if row[1] != "ok"],
    )
