"""Spatial indexing: 2D grid cells for aggregation and 3D cubes for distance joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

CELL_COLUMNS = ("cell_y", "cell_x")

# Makes cell indices positive. Not a power of two, so the equator does not fall on a boundary of large tiles.
_ID_OFFSET = 999_999_937


def cell_columns(cells_per_degree: int | Column, prefix: str = "") -> dict[str, Column]:
    """Return ``cell_y`` and ``cell_x`` expressions for ``<prefix>latitude`` and ``<prefix>longitude``."""
    return {
        "cell_y": floor(col(f"{prefix}latitude") * cells_per_degree),
        "cell_x": floor(col(f"{prefix}longitude") * cells_per_degree),
    }


def cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Pack ``(cell_y, cell_x)`` into a single integer with the same sort order."""
    return shiftleft(cell_y + _ID_OFFSET, 32) + (cell_x + _ID_OFFSET)


def cell_from_id(packed_id: Column) -> tuple[Column, Column]:
    """Unpack a ``cell_id`` into ``cell_y`` and ``cell_x``."""
    return shiftright(packed_id, 32) - _ID_OFFSET, packed_id % (1 << 32) - _ID_OFFSET


def tile_key(packed_id: Column, bits: int) -> Column:
    """Return the key of the square tile, ``2 ** bits`` cells per side, that contains a ``cell_id``."""
    mask = (1 << min(bits, 31)) - 1
    return packed_id.bitwiseOR(mask << 32 | mask)


def cube_key(vector: tuple[Column, ...], side_km: float) -> Column:
    """Return the join key of the cube that contains a ``sphere_vector``.

    Cubes need no special handling at the poles or the antimeridian. The key is a hash, so joining on it
    yields candidate pairs that must still be filtered by distance.
    """
    return xxhash64(*(floor(coord / side_km) for coord in vector))


def with_cubes_in_reach(
    rows: DataFrame,
    name: str,
    vector: tuple[Column, ...],
    reach_km: float,
    side_km: float,
) -> DataFrame:
    """Explode each row into one row per cube that may contain a point within ``reach_km`` of ``vector``."""
    reach_km += 1e-9
    index_cols = [f"_cube_{axis}" for axis in "xyz"]
    for index_col, coord in zip(index_cols, vector):
        bounds = floor((coord - reach_km) / side_km), floor(
            (coord + reach_km) / side_km
        )
        rows = rows.withColumn(index_col, explode(sequence(*bounds)))
    return rows.withColumn(name, xxhash64(*index_cols)).drop(*index_cols)
