"""Extract street centre lines from a traffic raster, one map tile at a time.

Every step uses a fixed-size neighbourhood. A tile with a halo of ``MARGIN`` cells therefore produces
the same lines as the full map would, and lines connect across tile boundaries.
"""

import numpy as np
import pandas as pd

SCHEMA = "cell_y bigint, cell_x bigint, line_y bigint, line_x bigint, kind string, degrees double"

# The eight neighbours of a cell, clockwise.
_NEIGHBOUR_OFFSETS = (
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
)
# Thinning removes cells in ascending order of traffic, as a fraction of the local maximum.
_THINNING_FRACTIONS = (0.1, 0.1, 0.25, 0.25, 0.5, 0.75, 1.0, 1.0)
# With enough trips every cell has some traffic, so a street must exceed the local background level.
_BACKGROUND_CELLS = 4
_BACKGROUND_MULTIPLIER = 2
_SPUR_CELLS = 3
_MATCH_CELLS = 2

MARGIN = (
    _BACKGROUND_CELLS
    + 2
    + 4 * (len(_THINNING_FRACTIONS) + 1)
    + _SPUR_CELLS
    + 2
    + _MATCH_CELLS
)


def trace_tile(
    cells: pd.DataFrame, tile_cells: int, cells_per_degree: int
) -> pd.DataFrame:
    """Snap each cell of a tile that is on or beside a street to the nearest centre line cell.

    ``cells`` holds the visited cells of the tile and its margin, with their ``trips`` counts. For a centre
    line cell, ``kind`` is ``'junction'``, or else the ``'end'`` or ``'middle'`` of a street; ``degrees``
    is its contribution to that street's length, in degrees of latitude.
    """
    size = tile_cells + 2 * MARGIN
    south, west = (
        int(cells[name].iloc[0]) * tile_cells - MARGIN for name in ("tile_y", "tile_x")
    )
    cell_y, cell_x = np.mgrid[south : south + size, west : west + size]
    traffic = np.zeros((size, size))
    traffic[cells.cell_y - south, cells.cell_x - west] = cells.trips

    skeleton = _skeletonize(_suppress_background(traffic), cell_y % 2 * 2 + cell_x % 2)
    lines = skeleton & (_sum_rasters(_neighbours(skeleton)) <= 2)
    links = _neighbours(lines)
    lon_scale = np.cos(np.radians(cell_y / cells_per_degree))
    degrees = (
        sum(
            link * np.hypot(dy, dx * lon_scale)
            for link, (dy, dx) in zip(links, _NEIGHBOUR_OFFSETS)
        )
        / 2
        / cells_per_degree
    )

    matched = np.zeros_like(lines)
    line_y, line_x = cell_y.copy(), cell_x.copy()
    search_range = range(-_MATCH_CELLS, _MATCH_CELLS + 1)
    for dy, dx in sorted(
        ((dy, dx) for dy in search_range for dx in search_range),
        key=lambda offset: np.hypot(*offset),
    ):
        new_matches = np.roll(lines, (-dy, -dx), (0, 1)) & ~matched
        line_y[new_matches] += dy
        line_x[new_matches] += dx
        matched |= new_matches

    output_mask = np.pad((matched | skeleton)[MARGIN:-MARGIN, MARGIN:-MARGIN], MARGIN)
    columns = {
        "cell_y": cell_y,
        "cell_x": cell_x,
        "line_y": line_y,
        "line_x": line_x,
        "kind": np.select(
            [~skeleton, ~lines, _sum_rasters(links) < 2],
            [None, "junction", "end"],
            "middle",
        ),
        "degrees": degrees * lines,
    }
    return pd.DataFrame({name: values[output_mask] for name, values in columns.items()})


def _neighbours(raster: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.roll(raster, (-dy, -dx), (0, 1)) for dy, dx in _NEIGHBOUR_OFFSETS]
    )


def _sum_rasters(rasters: np.ndarray) -> np.ndarray:
    return rasters.sum(axis=0, dtype=np.uint8)


def _dilate(raster: np.ndarray) -> np.ndarray:
    return np.maximum(raster, _neighbours(raster).max(axis=0))


def _suppress_background(traffic: np.ndarray) -> np.ndarray:
    offsets = range(-_BACKGROUND_CELLS, _BACKGROUND_CELLS + 1, 2)
    background = np.median(
        [np.roll(traffic, (dy, dx), (0, 1)) for dy in offsets for dx in offsets], axis=0
    )
    return traffic * (
        traffic >= _BACKGROUND_MULTIPLIER * background + 3 * np.sqrt(background)
    )


def _skeletonize(traffic: np.ndarray, subfields: np.ndarray) -> np.ndarray:
    """Thin the visited area to a skeleton that follows the highest-traffic cells and preserves connectivity."""
    mask = ~_dilate(~_dilate(traffic > 0))
    local_max = _dilate(_dilate(traffic))
    for fraction in _THINNING_FRACTIONS:
        mask = _remove_simple_cells(mask, traffic <= fraction * local_max, subfields)
    for _ in range(_SPUR_CELLS):
        mask &= _sum_rasters(_neighbours(mask)) > 1
    return _remove_simple_cells(mask, mask, subfields)


def _remove_simple_cells(
    mask: np.ndarray, removable: np.ndarray, subfields: np.ndarray
) -> np.ndarray:
    """Remove cells that are neither line endpoints nor needed for connectivity (Yokoi's connectivity number).

    Cells in the same subfield are never adjacent, so each of the four ``subfields`` can be processed in one pass.
    """
    for subfield in range(4):
        empty = ~_neighbours(mask)
        connectivity = sum(
            empty[side] & ~(empty[side + 1] & empty[(side + 2) % 8])
            for side in (0, 2, 4, 6)
        )
        mask = mask & ~(
            removable
            & (subfields == subfield)
            & (connectivity == 1)
            & (_sum_rasters(empty) < 7)
        )
    return mask
