"""Pure Python reference implementations of logic that can't be expressed in SQL."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple
from xml.etree import ElementTree


class Point(NamedTuple):
    trip: str
    segment: int
    step: int
    time: datetime | None
    latitude: float
    longitude: float
    elevation: float | None

    def cell(self, cells_per_degree: int) -> tuple[int, int]:
        return math.floor(self.latitude * cells_per_degree), math.floor(
            self.longitude * cells_per_degree
        )


def group_by_trip(rows: Iterable[tuple], timed: bool = False) -> dict[str, list[Point]]:
    """Return deduplicated, sorted points grouped by trip."""
    return _group_points(rows, timed, lambda point: point.trip)


def group_by_segment(
    rows: Iterable[tuple], timed: bool = False
) -> dict[tuple[str, int], list[Point]]:
    """Return deduplicated, sorted points grouped by trip and segment."""
    return _group_points(rows, timed, lambda point: (point.trip, point.segment))


def _group_points(rows, timed, key) -> dict:
    groups = defaultdict(list)
    for point in sorted(set(map(Point._make, rows)), key=lambda point: point[:3]):
        if point.time or not timed:
            groups[key(point)].append(point)
    return dict(groups)


def wrap_longitude(degrees: float) -> float:
    """Normalize a longitude to [-180, 180)."""
    return (degrees + 180) % 360 - 180


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in km between two ``(latitude, longitude)`` pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def is_recording(path: str) -> bool:
    """Return whether a path matches the default file filter."""
    folder, _, filename = path.rpartition("/")
    return (
        folder == "data/01_raw" and filename.endswith("gpx") and filename[0] not in "_."
    )


def read_gpx(trip: str, content: str) -> tuple[str, list[Point]]:
    """Parse a GPX document with ElementTree and return its parse status and points."""
    try:
        root = ElementTree.fromstring(content.encode())
    except ElementTree.ParseError:
        return "malformed", []
    if root.tag.rpartition("}")[2] != "gpx":
        return "malformed", []
    if (track := root.find("{*}trk")) is None:
        return "no_track", []
    points = [
        Point(
            trip,
            segment,
            step,
            _parse_time(point.findtext("{*}time")),
            _parse_number(point.get("lat"), 90),
            _parse_number(point.get("lon"), 180),
            _parse_number(point.findtext("{*}ele"), 1e308),
        )
        for segment, element in enumerate(track.findall("{*}trkseg"))
        for step, point in enumerate(element.findall("{*}trkpt"))
    ]
    if any(None in (point.latitude, point.longitude) for point in points):
        return "bad_position", []
    return ("ok" if points else "no_points"), points


def read_recordings(files: dict[str, str]) -> tuple[list[Point], list[tuple[str, str]]]:
    """Parse files matching the default filter. Return their points and a ``(path, reason)`` per rejected file."""
    parsed = {
        path: read_gpx(path, content)
        for path, content in files.items()
        if is_recording(path)
    }
    points = [point for _, file_points in parsed.values() for point in file_points]
    return points, [
        (path, status) for path, (status, _) in parsed.items() if status != "ok"
    ]


def after_changes(files: dict[str, str], changes: Iterable[tuple]) -> dict[str, str]:
    """Return a copy of ``files`` with all upserts and deletes applied in chronological order."""
    files = dict(files)
    for _, path, _, operation, content in sorted(
        changes, key=lambda change: (change[2], change[0])
    ):
        if operation == "put":
            files[path] = content or ""
        else:
            files.pop(path, None)
    return files


def _parse_number(text: str | None, max_abs: float) -> float | None:
    try:
        return value if abs(value := float(text)) <= max_abs else None
    except (TypeError, ValueError):
        return None


def _parse_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?)(Z|[+-]\d\d:\d\d)?",
        (text or "").strip(),
    )
    try:
        return match and datetime.fromisoformat(match[1][:26])
    except ValueError:
        return None
