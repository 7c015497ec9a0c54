"""Small synthetic tables covering the edge cases of every job. Invalid values are intentional."""

import json
import math
import random
from datetime import datetime

from tests.builders import at, make_gpx, make_place, make_track

# Just before the DST jump from 02:00 to 03:00 in New York, the session time zone of some tests.
DST_START_TIME = datetime(2023, 3, 12, 1, 58)
LIVE_START_TIME = datetime(2023, 5, 1, 23, 40)


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "track_points": track_points(),
        "places": places(),
        "boundaries": boundaries(),
        "live_fixes": live_fixes(),
        "geocoder_replies": geocoder_replies(),
        "trip_labels": [
            ("parked", " WALK "),
            ("climb", "car"),
            ("lone", "other"),
            ("gone", "bus"),
            ("twin a", None),
        ],
        "gpx_files": [
            ("data/01_raw/a.gpx", at(0), make_gpx([(0, 1, 2)])),
            ("data/01_raw/b.gpx", at(0), "<gpx>"),
        ],
        "file_changes": [],
    }


def track_points() -> list[tuple]:
    base_fixes = [
        (20 * n, 10.001 + 0.004 * n, 20.001, None if n == 2 else 50 + n)
        for n in range(9)
    ]
    dateline_fixes = [
        (25 * n, -16.5, (179.9985 + 0.0007 * n + 180) % 360 - 180, -3) for n in range(7)
    ]
    noisy_positions = [
        (lat, 20 if lat else 0)
        for lat in (10, 0, 10.0001, 10.1, 0, 10.0002, 10.2, 10.2, 10, 11)
    ]
    rows = [
        *make_track("lone", [(0, 10, 20, 5)]),
        *make_track("", [(None, 10, 20)]),
        *make_track("untimed", [(None, 10, 20.001, 1), (None, 10.03, 20.001, None)]),
        *make_track(
            "late clock",
            [(None, 10, 20), (30, 10, 20.001, 3), (120, 10, 20.002), (None, 10.03, 20)],
        ),
        *make_track(
            "backwards",
            [
                (300, 10, 20, 0),
                (330, 10, 20.001, 0),
                (330, 10, 20.002, 1),
                (0, 10, 20.003, 2),
            ],
        ),
        *make_track("half minute", [(0, 10, 20), (30, 10, 20.001)]),
        *make_track("handover", [(30, 10, 20.001), (180, 10.03, 20.001)]),
        *make_track(
            "parked",
            [(20 * (n - (n == 4)), 10.0001, 20, 9) for n in range(14)]
            + [(270, 10.01, 20, 9)],
        ),
        *make_track(
            "climb",
            [(0, 0.001, 0, 0), (600, 0.001, 0.01, 100), (1201, -0.001, -0.0, -4)],
        ),
        *make_track("no fix", [(0, 0, 0), (1, -0.0, 0)]),
        *make_track(
            "spiky", [(10 * n, *position) for n, position in enumerate(noisy_positions)]
        ),
        *make_track("to midnight", [(0, 10, 20), (14 * 3600, 10.03, 20)]),
        *make_track(
            "three days",
            [(0, 10, 20, 1), (60, 10.001, 20, 1), (3 * 86400, 10.03, 20, 1)],
        ),
        *make_track(
            "last year",
            [(0, 10.03, 20, 1), (90.000001, 10, 20, 1)],
            start=datetime(2022, 10, 31, 23, 59, 59),
        ),
        *make_track(
            "spring",
            [(45.5 * n, 48, 2 + n / 999, n) for n in range(8)],
            start=DST_START_TIME,
        ),
        *make_track(
            "next month",
            [(0, 48, 2, 1), (400, 48.02, 2, 1)],
            start=datetime(2023, 4, 25, 22, 30),
        ),
        *make_track('dateline "east" ñ', dateline_fixes),
        *make_track(
            "dateline 散歩",
            [(seconds + 15, *rest) for seconds, *rest in dateline_fixes],
        ),
        *make_track(
            "dateline 🚲",
            [(seconds + 165.000001, *rest) for seconds, *rest in dateline_fixes[::-1]],
        ),
        *make_track("pole", [(0, 89.999, 0), (60, 90, 0), (120, 89.999, 180)]),
        *make_track("on the dateline", [(0, -40, 180), (5, -40, -180)]),
        *make_track("twin a", base_fixes),
        *make_track("Twin A", base_fixes),
        *make_track("twin b", base_fixes[:4], segment=3),
        *make_track("twin b", base_fixes[4:], segment=9),
        *make_track("twin reversed", base_fixes[::-1]),
        *make_track("twin cut", base_fixes[:-1]),
        *_long_trip_rows(),
    ]
    rng = random.Random(1)
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _long_trip_rows() -> list[tuple]:
    """Generate one long trip with non-contiguous segment and step numbers, stops, time gaps and nulls."""
    rng = random.Random(2)
    rows, seconds, latitude = [], -4000.0, 9.995
    for segment in (0, 1, 2, 5, 16, 17, 40, 70_000):
        for step in sorted(rng.sample(range(45), rng.choice([1, 25, 40]))):
            seconds += rng.choice([0, 0.2, 20, 35, 35, 50, 50, 70, 300, 700, -15])
            latitude += rng.choice([0, 0, 0, 0, 0.00001, 0.003, -0.0015])
            timestamp = at(seconds) if rng.random() < 0.85 else None
            elevation = rng.choice([None, None, None, 10.5, 12.0])
            rows.append(
                (
                    "data/01_raw/ring-shuttle-logger.gpx",
                    segment,
                    step,
                    timestamp,
                    latitude,
                    20.0003,
                    elevation,
                )
            )
    return rows


def places() -> list[tuple]:
    address = {
        "country": "Ardia",
        "state": "North",
        "postcode": "00120",
        "neighbourhood": "Mill",
    }
    return [
        make_place(7, 10.0, 20.0, city="Shadowed", suburb="Twin"),
        make_place(
            3,
            10.0,
            20.0,
            city="Elm",
            town="Old Elm",
            time_zone="America/Bogota",
            **address,
        ),
        make_place(
            4,
            10.001,
            20.001,
            city="Elm",
            suburb="Docks",
            time_zone="Asia/Kolkata",
            **address,
        ),
        make_place(
            5,
            10.03,
            20.0,
            town="Fen",
            suburb="Heights",
            time_zone="Mars/Olympus",
            **address,
        ),
        make_place(
            6, 10.015, 20.0, city="", town="Unused", suburb="", time_zone="+02:00"
        ),
        make_place(
            8, -16.5, -179.9995, city="Reef ", suburb="Lagoon", time_zone="pacific/fiji"
        ),
        make_place(9, 89.9995, 90.0, town="Icecap"),
        make_place(
            10,
            48.0,
            2.0,
            city="Loire",
            suburb="Centre",
            time_zone="Europe/Paris",
            **address,
        ),
        make_place(1, None, 20.0, city="Nowhere"),
        make_place(2, 10.0, None, city="Nowhere"),
    ]


def boundaries() -> list[tuple]:
    square = [(9.9903, 19.99), (9.9903, 20.0102), (10.0203, 20.0102), (10.0203, 19.99)]
    concave_ring = [
        (9.9, 19.9),
        (9.9, 20.1),
        (10.0052, 19.95),
        (10.1, 20.1),
        (10.1, 19.9),
    ]
    rings = {
        "square": square,
        "reversed and closed": [square[0], *square[::-1]],
        "notched": concave_ring,
        "bow tie": [square[0], square[2], square[3], square[1]],
        "continent": [
            (-60.5, -170.5),
            (-60.5, 179.9999),
            (95.0, 179.9999),
            (80.5, -170.5),
        ],
        "missing": None,
        "empty": [],
        "line": square[:2],
        "hole in the data": [*square[:3], (None, 19.99)],
        None: [*square[:3], (math.nan, 19.99)],
    }
    return [
        (boundary_id, "zone", name, ring)
        for boundary_id, (name, ring) in enumerate(rings.items())
    ]


def live_fixes() -> list[tuple]:
    raw_timestamps = [
        "2023-05-01T23:41:00Z",
        "2023-05-01 23:41:00",
        " 2023-05-01T23:41:00-05:30  ",
        "2023-05-01 23:41:00.250000+00:00",
        "2023-05-01 23:41:00.999999999+00:00",
        "2023-05-01 23:41:00+00:00",
        "2023-05-01T23:41:00.1234567890Z",
        "2023-05-01T23:41:00.",
        "2023-05-01t23:41:00z",
        "2023-05-01T23:41:00Z\n",
        "2023-05-01T24:00:00",
        "2023-05-01T23:59:60",
        "2023-02-30 10:00:00",
        "2023-03-12 02:30:00",
        "2003-05-01T23:41:00Z",
        "2023-06-01T23:41:00Z",
        "2023-04-30T23:40:00Z",
        "2023-04-30T23:39:59.999999Z",
        "2023-05-01",
        "1682984460000",
        "２０２３-05-01T23:41:00Z",
        "",
        None,
    ]
    fixes = [
        (1, "spellings", timestamp, 10.0, 20.0, None) for timestamp in raw_timestamps
    ]
    positions = [
        (None, 20.0),
        (math.nan, 20.0),
        (90.5, 20.0),
        (10.0, -999.0),
        (math.inf, -math.inf),
        (90.0, 180.0),
    ]
    fixes += [
        (2, "positions", LIVE_START_TIME.isoformat(), *position, math.nan)
        for position in positions * 2
    ]

    rng = random.Random(3)
    for device_id, trips in {
        3: ["out", "back"],
        4: ["long"],
        5: ["long", "errand"],
    }.items():
        seconds = -9000
        for _ in range(30):
            seconds += rng.choice([0, 10, 40, 300, 301, 900, 1800, 1801])
            position = rng.choice([10.0, 10.03, 10.015, 10.11]), rng.choice(
                [20.0, 19.9999]
            )
            fixes.append(
                (
                    device_id,
                    rng.choice(trips),
                    at(seconds, LIVE_START_TIME).isoformat(),
                    *position,
                    4.0,
                )
            )
    fixes += rng.choices(fixes, k=20)
    rng.shuffle(fixes)
    rows = [(fix_id, *fix, LIVE_START_TIME) for fix_id, fix in enumerate(fixes)]
    return rows + rng.choices(rows, k=20)


def geocoder_replies() -> list[tuple]:
    def make_body(**fields) -> str:
        return json.dumps({"city": "Outside", "address": fields})

    responses = [
        ("10.0, 20.0", 5, make_body(city="Elm", postcode="00120")),
        ("1e1, 2.0E1", 5, make_body(city=None, town="Fen", postcode=120)),
        ("10.0, 20.0", 1, make_body(city="Older")),
        ("10.0, 20.0", 9, '{"error": "busy"}'),
        (
            "10.03, 20",
            1,
            make_body(city="", town="Unused", village="Ford", suburb=["a"]),
        ),
        ("10.03, 20.001", 1, '{"address": {"city": "Cut'),
        ("10.03, 20.001", 2, None),
        ("-0.0, 0", 1, make_body()),
        ("48.0,2.0", 1, make_body(city="No space")),
        ("48.0, 2.0, 0", 1, "<html>Try again later</html>"),
    ]
    return [
        (response_id, query, at(seconds), body)
        for response_id, (query, seconds, body) in enumerate(responses)
    ]
