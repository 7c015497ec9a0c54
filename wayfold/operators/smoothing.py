"""Distributed Kalman filter for track segments of any length.

The filter is a recurrence, so a block of points can only be smoothed once its entry state is known.
In homogeneous coordinates ``(latitude * w, longitude * w, variance * w, w)`` each step is linear,
so a whole block reduces to one 4x4 transition matrix. The matrices for the blocks of long segments
are computed in parallel, a short sequential scan over them yields each block's entry state,
and then all blocks are smoothed in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, min_by

from wayfold.functions import clock
from wayfold.operators.blocks import BLOCK_KEY, POINT_KEY, with_block_key, map_blocks
from wayfold.scratch import materialize

_ENTRY_STATE_COLUMNS = ("entry_latitude", "entry_longitude", "entry_variance")

_BLOCK_SCHEMA = "trip string, _span bigint, segment bigint, _block bigint"
_ENTRY_SCHEMA = f"{_BLOCK_SCHEMA}, entry_latitude double, entry_longitude double, entry_variance double, is_exact boolean"
_SUMMARY_SCHEMA = f"{_BLOCK_SCHEMA}, next_block bigint, entry_longitude double, matrix array<double>, east array<double>"
_RESULT_SCHEMA = "trip string, segment bigint, step bigint, smooth_latitude double, smooth_longitude double, variance double"


def smooth_tracks(
    points: DataFrame, fix_variance: float = 25.0, variance_per_second: float = 9.0
) -> DataFrame:
    """Return a smoothed position and its ``variance`` for each point with a timestamp.

    The filter resets for each segment. Variance grows by ``variance_per_second`` between
    fixes, so a fix is weighted more heavily after a longer gap.
    """
    kalman = _KalmanFilter(fix_variance, variance_per_second)
    micros = clock.micros_between(
        clock.timestamp_literal("1970-01-01"), col("time")
    ).alias("micros")
    fixes = with_block_key(
        points.filter(col("time").isNotNull()).select(
            *POINT_KEY, "latitude", "longitude", micros
        )
    )

    segment_window = Window.partitionBy("trip", "segment").orderBy("_block")
    block_links = materialize(
        fixes.groupBy(*BLOCK_KEY)
        .agg(min_by("micros", "step").alias("micros"))
        .select(
            *BLOCK_KEY,
            lead("_block").over(segment_window).alias("next_block"),
            lead("micros").over(segment_window).alias("next_micros"),
        )
        .filter(col("next_block").isNotNull())
    )

    # Longitude unwrapping depends on the current estimate. Where it is ambiguous, a matrix is only
    # accepted once computed from the correct entry state. Each iteration resolves at least one more block.
    fixes_with_state = fixes.withColumns(
        dict.fromkeys(_ENTRY_STATE_COLUMNS, lit(None).cast("double"))
    )
    converged = block_links.isEmpty()
    while not converged:
        summaries = map_blocks(
            fixes_with_state.join(block_links, list(BLOCK_KEY)),
            kalman.summarise,
            _SUMMARY_SCHEMA,
        )
        sorted_summaries = summaries.repartition(
            "trip", "segment"
        ).sortWithinPartitions("trip", "segment", "_block")
        entry_states = materialize(
            sorted_summaries.mapInArrow(_propagate_block_states, _ENTRY_SCHEMA)
        )
        fixes_with_state = fixes.join(
            entry_states.drop("is_exact"), list(BLOCK_KEY), "left"
        )
        converged = entry_states.filter(~col("is_exact")).isEmpty()
    return map_blocks(fixes_with_state, kalman.smooth, _RESULT_SCHEMA)


def _wrap_longitude(degrees: float) -> float:
    return degrees - 360 * ((degrees + 180) // 360)


def _linear_scan(factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = factors[i] * x[i - 1] + terms[i]`` by recursive doubling. The first factor must be 0."""
    factors = factors.copy()
    values = terms.copy()
    stride = 1
    while stride < len(values) and factors.any():
        values[stride:] += factors[stride:] * values[:-stride]
        factors[stride:] *= factors[:-stride]
        stride *= 2
    return values


@dataclass(frozen=True)
class _KalmanFilter:
    fix_variance: float
    variance_per_second: float

    def smooth(self, points: pa.Table, bounds: np.ndarray) -> pa.Table:
        """Return the estimated position and variance at each point."""
        estimates = self._run(points, bounds)
        names = [*POINT_KEY, "smooth_latitude", "smooth_longitude", "variance"]
        return pa.table([*points.select(POINT_KEY).columns, *estimates[:3]], names)

    def summarise(self, points: pa.Table, bounds: np.ndarray) -> pa.Table:
        """Compute the transition matrix from each block's entry state to that of the next block."""
        latitudes = points["latitude"].to_numpy()
        micros = points["micros"].to_numpy()
        unwrapped = self._run(points, bounds)[3]
        matrices, extents = [], []
        for start, stop in pairwise(bounds):
            longitudes = unwrapped[start:stop]
            process_noise = self._drifts(
                np.append(micros[start:stop], points["next_micros"][start].as_py())
            )
            matrices.append(
                self._product(latitudes[start:stop], longitudes, process_noise).ravel()
            )
            extents.append([longitudes[0], longitudes.min(), longitudes.max()])
        blocks = points.select([*BLOCK_KEY, "next_block", "entry_longitude"]).take(
            bounds[:-1]
        )
        return blocks.append_column("matrix", pa.array(matrices)).append_column(
            "east", pa.array(extents)
        )

    def _drifts(self, micros: np.ndarray) -> np.ndarray:
        return self.variance_per_second * (np.maximum(np.diff(micros), 0) / 1e6)

    def _run(self, points: pa.Table, bounds: np.ndarray) -> np.ndarray:
        """Return four rows: the estimated latitude, longitude and variance, and each fix's unwrapped longitude."""
        starts, sizes = bounds[:-1], np.diff(bounds)
        *entry_position, entry_variance = (
            points[name].take(starts).to_numpy() for name in _ENTRY_STATE_COLUMNS
        )
        variance = self._variances(points["micros"].to_numpy(), starts, entry_variance)
        prior_weight = 1 - variance / self.fix_variance

        fixes = np.stack(
            [points[name].to_numpy() for name in ("latitude", "longitude")]
        )
        deltas = np.diff(fixes, prepend=0)
        deltas[:, starts] = np.nan_to_num(fixes[:, starts] - entry_position)
        decay = prior_weight.copy()
        decay[starts] = 0

        # The residual (fix minus estimate) follows a linear recurrence once the longitude wraps are known.
        # These are found by fixed-point iteration; each pass resolves at least one more point per block.
        wraps, residual = None, np.zeros(len(variance))
        while True:
            prev_residual = np.roll(residual, 1)
            prev_residual[starts] = 0
            new_wraps = (deltas[1] + prev_residual + 180) // 360
            if wraps is not None and np.array_equal(new_wraps, wraps, equal_nan=True):
                break
            wraps = new_wraps
            residual = _linear_scan(decay, prior_weight * (deltas[1] - 360 * wraps))
        total_wraps = np.cumsum(wraps)
        unwrapped = fixes[1] - 360 * (
            total_wraps - np.repeat(total_wraps[starts] - wraps[starts], sizes)
        )
        latitude = fixes[0] - _linear_scan(decay, prior_weight * deltas[0])
        longitude = _wrap_longitude(fixes[1] - residual)
        starts_without_prior = starts[np.isnan(entry_variance)]
        longitude[starts_without_prior] = fixes[1, starts_without_prior]
        return np.stack([latitude, longitude, variance, unwrapped])

    def _variances(
        self, micros: np.ndarray, starts: np.ndarray, entry_variance: np.ndarray
    ) -> np.ndarray:
        """Compute variances by composing the per-step maps ``v -> (a v + b) / (c v + 1)`` with recursive doubling.

        A block's first map is constant. Its entry variance already includes the process noise up to its first fix.
        """
        process_noise = np.append(0.0, self._drifts(micros))
        c = 1 / (process_noise + self.fix_variance)
        a = self.fix_variance * c
        b = self.fix_variance * process_noise * c
        a[starts] = c[starts] = 0
        b[starts] = self.fix_variance * np.nan_to_num(
            entry_variance / (entry_variance + self.fix_variance), nan=1
        )
        for stride in 1 << np.arange(
            int(np.diff(starts, append=len(a)).max()).bit_length()
        ):
            (a1, b1, c1), (a2, b2, c2) = (
                [coef[idx] for coef in (a, b, c)]
                for idx in (np.s_[:-stride], np.s_[stride:])
            )
            a[stride:], b[stride:], c[stride:] = np.stack(
                [a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1]
            ) / (c2 * b1 + 1)
        return b

    def _product(
        self, latitudes: np.ndarray, longitudes: np.ndarray, process_noise: np.ndarray
    ) -> np.ndarray:
        """Multiply the per-fix transition matrices (measurement update, then prediction) by pairwise reduction."""
        matrices = np.tile(np.eye(4) * self.fix_variance, (len(process_noise), 1, 1))
        matrices[:, 0, 2], matrices[:, 1, 2], matrices[:, 3, 2] = (
            latitudes,
            longitudes,
            1.0,
        )
        matrices[:, 2] += process_noise[:, None] * matrices[:, 3]
        while len(matrices) > 1:
            num_paired = len(matrices) // 2 * 2
            matrices = np.concatenate(
                [
                    matrices[1:num_paired:2] @ matrices[0:num_paired:2],
                    matrices[num_paired:],
                ]
            )
            matrices /= matrices[:, 3:, 3:].copy()
        return matrices[0]


def _propagate_block_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate each segment's state through its blocks' transition matrices. Blocks must arrive sorted."""
    segment_key = entry_state = None
    for batch in batches:
        records = []
        for block in batch.to_pylist():
            if segment_key != (block["trip"], block["segment"]):
                segment_key = (block["trip"], block["segment"])
                state = [0.0, 0.0, 1.0, 0.0]
                is_exact = True
            else:
                first_longitude, west, east = block["east"]
                longitude = first_longitude - _wrap_longitude(
                    first_longitude - entry_state[1]
                )
                state = [entry_state[0], longitude, entry_state[2], 1.0]
                assumed_lon = block["entry_longitude"]
                entry_matches = (
                    assumed_lon is not None
                    and abs(_wrap_longitude(assumed_lon - entry_state[1])) < 1e-11
                )
                is_exact = (
                    entry_matches or max(east, longitude) - min(west, longitude) < 180
                )
            *scaled, weight = (np.reshape(block["matrix"], (4, 4)) @ state).tolist()
            entry_state = [
                scaled[0] / weight,
                _wrap_longitude(scaled[1] / weight),
                scaled[2] / weight,
            ]
            key = {name: block[name] for name in BLOCK_KEY} | {
                "_block": block["next_block"]
            }
            records.append(
                key
                | dict(zip(_ENTRY_STATE_COLUMNS, entry_state))
                | {"is_exact": is_exact}
            )
        if records:
            yield pa.RecordBatch.from_pylist(records)
