"""NumPy utilities for vectorised operations on all rows of a batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64. Each ``seed`` gives a different bijection."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of an integer or boolean array, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def sliding_sum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sum of each sliding window over an integer or boolean array."""
    totals = prefix_sums(values)
    return totals[window_size:] - totals[:-window_size]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    """Replace each hash's lower 32 bits with its index, so a minimum also encodes its leftmost position."""
    return hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )


def places(keys: np.ndarray) -> np.ndarray:
    """Extract the positions that ``pack_hash_positions`` stored in ``keys``."""
    return keys.astype(np.uint32).astype(np.int64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View a string or binary column as rows of ``dtype`` values. Nulls become empty rows."""
        column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """View a numeric list column as a ragged array. Nulls become empty rows."""
        column = _combine_chunks(column)
        return cls(
            column.flatten().to_numpy(),
            prefix_sums(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> "Ragged":
        """Build one range per row: ``sizes[i]`` values from ``starts[i]`` in increments of ``step``."""
        offsets = prefix_sums(sizes)
        return cls(
            np.repeat(starts - step * offsets[:-1], sizes)
            + np.arange(0, step * offsets[-1], step),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once per element of the corresponding row."""
        return np.repeat(row_values, self.sizes, axis=0)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-element ``values`` by row with ``ufunc`` (sum by default). Empty rows yield 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty], axis=0)
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = changes(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.keep(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column. Hashes are reinterpreted as signed because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column, which Spark transfers without per-element processing."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def cartesian_subtrees(
    hashes: Ragged, min_width: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtrees of each row's Cartesian tree with at least ``min_width`` nodes, as (root, start, end).

    ``[start, end)`` is the maximal range in which the root is the leftmost minimum hash.
    Hashes are compared by their upper 32 bits, and all indices refer to the flattened values array.
    """
    keys = pack_hash_positions(hashes.values)
    row_start = hashes.spread(hashes.offsets[:-1])
    row_end = hashes.spread(hashes.offsets[1:])
    min_keys = sliding_min(keys, min_width)
    min_keys = min_keys[
        np.arange(len(min_keys)) + min_width <= row_end[: len(min_keys)]
    ]
    min_keys = min_keys[changes(min_keys)]
    root = places(min_keys)
    row_start = row_start[root]
    row_end = row_end[root]

    sparse_table = {1: keys}
    while 2 * (width := max(sparse_table)) <= hashes.sizes.max(initial=0):
        sparse_table[2 * width] = np.minimum(
            sparse_table[width][:-width], sparse_table[width][width:]
        )
    start, end = root.copy(), root + 1
    for width, minima in reversed(sparse_table.items()):
        start -= width * (
            (start - width >= row_start)
            & (minima.take(start - width, mode="clip") > min_keys)
        )
        end += width * (
            (end + width <= row_end) & (minima.take(end, mode="clip") > min_keys)
        )
    return root, start, end
