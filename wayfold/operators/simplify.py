"""Track simplification using the Douglas-Peucker algorithm (1973)."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    cos,
    explode,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    radians,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wayfold.operators.blocks import POINT_KEY, map_blocks
from wayfold.operators.frames import union_by_name
from wayfold.scratch import materialize

METRES_PER_DEGREE = 111_195

_SEGMENT_KEY = ["trip", "segment"]
_COLUMNS = [*POINT_KEY, "latitude", "longitude"]
_SCHEMA = "trip string, segment bigint, step bigint, latitude double, longitude double"
_VERTEX_COLUMNS = ("step", "latitude", "longitude")
# Spirals produce very unbalanced splits. After this many passes, sections are also split near their midpoint.
_PASSES_BEFORE_BISECTION = 6


def simplify_tracks(
    points: DataFrame, tolerance_m: float = 10.0, task_steps: int = 1 << 16
) -> DataFrame:
    """Return a subset of the points such that every dropped point is within ``tolerance_m`` of the simplified track.

    Distances use a planar projection centred on each segment's first point. Sections longer than
    ``task_steps`` are split at their farthest point, found by aggregation, until each is within tolerance
    or short enough to be simplified in a single task.
    """
    points = points.select(*_COLUMNS)
    endpoints = [
        struct(*(agg_fn(name, "step").alias(name) for name in _VERTEX_COLUMNS)).alias(
            endpoint
        )
        for endpoint, agg_fn in (("start", min_by), ("end", max_by))
    ]
    is_long = col("end.step") - col("start.step") > task_steps
    long_segments = points.groupBy(*_SEGMENT_KEY).agg(*endpoints).filter(is_long)
    pending = materialize(
        long_segments.withColumns({"plane": col("start"), "straight": lit(False)})
    )
    completed = pending.limit(0)
    for passes in itertools.count():
        if pending.isEmpty():
            break
        sections = materialize(
            _split_stretches(
                _join_stretches(points, pending, task_steps),
                tolerance_m,
                passes >= _PASSES_BEFORE_BISECTION,
            )
        )
        needs_split = is_long & ~col("straight")
        pending = sections.filter(needs_split)
        completed = union_by_name(completed, sections.filter(~needs_split))

    step = col("step")
    joined = _join_stretches(points, completed, task_steps, "left")
    candidates = joined.filter(
        ~col("straight").eqNullSafe(True)
        | step.isin(col("start.step"), col("end.step"))
    )
    block_points = candidates.select(
        *_COLUMNS,
        lit(0).alias("_span"),
        col("start.step").alias("_block"),
        *(
            col("plane")[name].alias(f"plane_{name}")
            for name in ("latitude", "longitude")
        ),
        (
            step.eqNullSafe(col("start.step")) & ~step.eqNullSafe(col("plane.step"))
        ).alias("ends_another"),
    )

    def simplify_blocks(blocks: pa.Table, bounds: np.ndarray) -> pa.Table:
        keep_mask = _douglas_peucker(
            _project_to_plane(blocks, bounds), bounds, tolerance_m
        )
        return blocks.select(_COLUMNS).filter(
            keep_mask & ~blocks["ends_another"].to_numpy()
        )

    return map_blocks(block_points, simplify_blocks, _SCHEMA)


def _join_stretches(
    points: DataFrame, sections: DataFrame, task_steps: int, how: str = "inner"
) -> DataFrame:
    """Range-join points to the sections containing them, binning by step to avoid skew from long segments."""
    first_bin, last_bin, point_bin = (
        floor(col(name) / task_steps) for name in ("start.step", "end.step", "step")
    )
    binned = sections.withColumn("range", explode(sequence(first_bin, last_bin)))
    binned = binned.withColumnsRenamed({name: f"of_{name}" for name in _SEGMENT_KEY})
    key_conditions = [col(name) == col(f"of_{name}") for name in _SEGMENT_KEY]
    in_section = col("step").between(col("start.step"), col("end.step"))
    return points.join(
        binned, [*key_conditions, point_bin == col("range"), in_section], how
    )


def _split_stretches(points: DataFrame, tolerance_m: float, bisect: bool) -> DataFrame:
    """Split each section at its farthest point, or mark it ``straight`` if all points are within tolerance."""
    distance = col("metres")
    vertex = struct(*_VERTEX_COLUMNS)
    fraction = (col("step") - col("start.step")) / (col("end.step") - col("start.step"))
    conditions = [
        distance > tolerance_m,
        (distance > tolerance_m) & fraction.between(0.25, 0.75),
    ][: 1 + bisect]
    farthest = [
        max_by(vertex, when(condition, struct(distance, -col("step"))))
        for condition in conditions
    ]
    vertices = sort_array(
        array_distinct(array_compact(array("start", *farthest, "end")))
    ).alias("corners")
    sections = (
        points.withColumn("metres", _distance_to_chord_m())
        .groupBy(*_SEGMENT_KEY, "plane", "start", "end")
        .agg(vertices)
    )
    subsections = sections.withColumn(
        "part", explode(sequence(lit(1), size("corners") - 1))
    )
    endpoints = {
        "start": get("corners", col("part") - 1),
        "end": get("corners", "part"),
    }
    return subsections.withColumns(
        {**endpoints, "straight": size("corners") == 2}
    ).drop("corners", "part")


def _distance_to_chord_m() -> Column:
    """Return the distance in metres from a point to the chord between its section's endpoints."""

    def project_point(prefix: str) -> tuple[Column, Column]:
        east = pmod(col(f"{prefix}longitude") - col("plane.longitude") + 180, 360) - 180
        return east * cos(radians("plane.latitude")), col(f"{prefix}latitude")

    (x, y), (start_x, start_y), (end_x, end_y) = map(
        project_point, ("", "start.", "end.")
    )
    x = x - start_x
    y = y - start_y
    chord_x = end_x - start_x
    chord_y = end_y - start_y
    fraction = try_divide(
        x * chord_x + y * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    return METRES_PER_DEGREE * hypot(x - fraction * chord_x, y - fraction * chord_y)


def _project_to_plane(blocks: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """Project positions to complex numbers: metres east (real) and north (imaginary) of the segment's first point."""

    def with_origin(name: str) -> tuple[np.ndarray, np.ndarray]:
        values = blocks[name].to_numpy()
        origin = blocks[f"plane_{name}"].to_numpy()
        return values, np.where(
            np.isnan(origin), np.repeat(values[bounds[:-1]], np.diff(bounds)), origin
        )

    (latitude, origin_latitude), (longitude, origin_longitude) = with_origin(
        "latitude"
    ), with_origin("longitude")
    east = ((longitude - origin_longitude + 180) % 360 - 180) * np.cos(
        np.radians(origin_latitude)
    )
    return METRES_PER_DEGREE * (east + 1j * (latitude - origin_latitude))


def _douglas_peucker(
    positions: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Douglas-Peucker vectorized across all sections and return a boolean mask of the points to keep."""
    keep_mask = np.zeros(len(positions), dtype=bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        vertex_indices = np.flatnonzero(keep_mask)
        section_ids = vertex_indices.searchsorted(candidates)
        start = positions[vertex_indices[section_ids - 1]]
        chord = positions[vertex_indices[section_ids]] - start
        offset = positions[candidates] - start
        fraction = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        distance = np.abs(offset - fraction.clip(0, 1) * chord)

        first_idx = np.flatnonzero(np.diff(section_ids, prepend=-1))
        max_distance = np.repeat(
            np.maximum.reduceat(distance, first_idx),
            np.diff(first_idx, append=len(section_ids)),
        )
        farthest = np.flatnonzero(
            (distance == max_distance) & (max_distance > tolerance)
        )
        keep_mask[
            candidates[farthest[np.diff(section_ids[farthest], prepend=-1) > 0]]
        ] = True
        candidates = candidates[(max_distance > tolerance) & ~keep_mask[candidates]]
    return keep_mask
