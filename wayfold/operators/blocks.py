"""Scalable ordered operations over trips of any length.

A window partitioned by ``trip`` would process a months-long recording in a single task. To avoid
this skew, a trip's points, ordered by ``(segment, step)``, are partitioned at three levels:

* a **block** is a fixed range of steps within one segment;
* a **span** is a fixed range of segments, and processes one summary row per block;
* the **trip** processes one summary row per span.

Points are shuffled once, by block; higher levels shuffle only the summaries. Results match those of a
window over the whole trip. Rows with the same ``trip``, ``segment`` and ``step`` are duplicates.

Functions that return points retain the ``_span`` and ``_block`` columns so that downstream
operators can reuse the partitioning. ``drop_block_key`` removes them.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc_nulls_first,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
)

from wayfold import settings
from wayfold.operators.reducers import (
    Measure,
    Reducer,
    first_known,
    first_value,
    highest,
    last_known,
    last_value,
    total,
)
from wayfold.operators.sizing import (
    fits_broadcast,
    splittable,
    spread,
    estimate_point_count,
)
from wayfold.scratch import materialize

Scope = Literal["trip", "segment"]

POINT_KEY = ("trip", "segment", "step")
BLOCK_KEY = ("trip", "_span", "segment", "_block")

_HOT_KEY_SAMPLE_THRESHOLD = 16


class _WindowLevel(NamedTuple):
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def window(self, backwards: bool = False) -> WindowSpec:
        direction = desc_nulls_first if backwards else asc_nulls_first
        return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))

    def position(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])


class _CarryRule(NamedTuple):
    """Rule for propagating a value across blocks: a per-block reducer and a window function over preceding rows."""

    summarise: Reducer
    from_earlier: Callable[[str, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


_BLOCK_LEVEL = _WindowLevel(BLOCK_KEY, ("step",))
_LEVELS_BY_SCOPE = {
    "trip": (
        _BLOCK_LEVEL,
        _WindowLevel(("trip", "_span"), ("segment", "_block")),
        _WindowLevel(("trip",), ("_span",)),
    ),
    "segment": (_BLOCK_LEVEL, _WindowLevel(("trip", "_span", "segment"), ("_block",))),
}
_CARRY_PREVIOUS = _CarryRule(last_value, lambda name, window: lag(name).over(window))
_CARRY_NEXT = _CarryRule(first_value, _CARRY_PREVIOUS.from_earlier)
_CARRY_LAST_NON_NULL = _CarryRule(
    last_known, lambda name, window: last(name, True).over(_preceding_frame(window))
)
_CARRY_TOTAL = _CarryRule(
    total, lambda name, window: F.sum(name).over(_preceding_frame(window))
)


def with_block_key(points: DataFrame) -> DataFrame:
    """Add the ``BLOCK_KEY`` columns if they are not already present."""
    if "_block" in points.columns:
        return points
    bits = settings.get_block_bits(points.sparkSession)
    return points.withColumns(
        {"_span": shiftright("segment", bits), "_block": shiftright("step", bits)}
    )


def drop_block_key(points: DataFrame) -> DataFrame:
    """Drop the columns added by ``with_block_key``."""
    return points.drop("_span", "_block")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate on ``POINT_KEY``. Most duplicates are dropped before the shuffle."""
    return points.dropDuplicates(list(POINT_KEY))


def deduplicate_if_skewed(points: DataFrame) -> DataFrame:
    """Deduplicate points only if some key's row count reaches roughly the block size.

    The operators in this module deduplicate within each block, which saves a shuffle but sends all
    duplicates of a point to one task. Hot keys are detected by sampling, which affects only performance.
    ``with_previous``, ``with_neighbours`` and ``forward_fill`` handle this skew internally.
    """
    fraction = min(
        _HOT_KEY_SAMPLE_THRESHOLD / 2 ** settings.get_block_bits(points.sparkSession),
        1.0,
    )
    sample_counts = (
        points.select(*POINT_KEY).sample(fraction, seed=1).groupBy(*POINT_KEY).count()
    )
    is_skewed = not sample_counts.filter(
        col("count") >= _HOT_KEY_SAMPLE_THRESHOLD
    ).isEmpty()
    return deduplicate_points(points) if is_skewed else points


def deduplicate_by_block(points: DataFrame) -> DataFrame:
    """Partition points by block and deduplicate within each block."""
    return _apply_window_and_deduplicate(
        _partition_by_block(points), _BLOCK_LEVEL.window(), {}
    )


def map_blocks(
    points: DataFrame, func: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete blocks, each deduplicated and sorted by step.

    ``func`` receives the points and an array of block start offsets whose last element is the row count.
    """
    window = _BLOCK_LEVEL.window()
    flagged = _apply_window_and_deduplicate(
        _partition_by_block(points),
        window,
        {"_opens": lag("step").over(window).isNull()},
    )

    def map_complete_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            offsets = np.flatnonzero(buffer["_opens"].to_numpy())
            if len(offsets) > 1:
                yield from func(buffer.slice(0, offsets[-1]), offsets).to_batches()
                buffer = buffer.slice(offsets[-1])
        if buffer:
            yield from func(buffer, np.array([0, len(buffer)])).to_batches()

    return flagged.sortWithinPartitions(*BLOCK_KEY, "step").mapInArrow(
        map_complete_blocks, schema
    )


def concatenate_text(
    points: DataFrame,
    text: Column,
    separator: str,
    within: Scope,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Concatenate ``text`` in point order, returning one row per trip or segment. ``points`` must be deduplicated.

    Blocks are sorted and concatenated in parallel; only the resulting strings are merged in a single task.
    """
    df = with_block_key(points).withColumns(
        {"text": text} | {name: value for name, (_, value) in measures.items()}
    )
    for level in _LEVELS_BY_SCOPE[within]:
        fragments = sort_array(collect_list(struct(*level.order, "text")))
        df = df.groupBy(*level.keys).agg(
            array_join(fragments.text, separator).alias("text"),
            *(
                reducer(col(name), level.position()).alias(name)
                for name, (reducer, _) in measures.items()
            ),
        )
    return drop_block_key(df)


def with_previous(
    points: DataFrame, columns: Sequence[str], within: Scope = "trip"
) -> DataFrame:
    """Deduplicate points and add ``previous_<column>`` from the preceding point in the trip or segment."""
    points, row_count, (last_values,) = _summarise_blocks(
        points, columns, _CARRY_PREVIOUS
    )
    seeded = spread(
        _union_seed_rows(
            points,
            _propagate_summaries(
                last_values, _LEVELS_BY_SCOPE[within], columns, _CARRY_PREVIOUS
            ),
        ),
        BLOCK_KEY,
        row_count,
    )
    window = _BLOCK_LEVEL.window()
    return _apply_window_and_deduplicate(
        seeded, window, {f"previous_{name}": lag(name).over(window) for name in columns}
    )


def with_neighbours(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate points and add ``previous_<column>`` and ``next_<column>`` from the adjacent points."""
    points, row_count, (last_values, first_values) = _summarise_blocks(
        points, columns, _CARRY_PREVIOUS, _CARRY_NEXT
    )
    lag_seeds = _propagate_summaries(
        last_values, _LEVELS_BY_SCOPE["trip"], columns, _CARRY_PREVIOUS
    )
    lead_seeds = _propagate_summaries(
        first_values, _LEVELS_BY_SCOPE["trip"], columns, _CARRY_NEXT, backwards=True
    ).withColumn("_tail", lit(True))
    window = Window.partitionBy(*BLOCK_KEY).orderBy("_tail", "step")
    return (
        spread(
            _union_seed_rows(_union_seed_rows(points, lag_seeds), lead_seeds),
            BLOCK_KEY,
            row_count,
        )
        .withColumn("_copy", lag("step").over(window) == col("step"))
        .filter(~col("_copy").eqNullSafe(True))
        .withColumns(
            {f"previous_{name}": lag(name).over(window) for name in columns}
            | {f"next_{name}": lead(name).over(window) for name in columns}
        )
        .filter(col("step").isNotNull())
        .drop("_tail", "_copy")
    )


def forward_fill(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate points and fill nulls in ``columns`` with the last preceding non-null value in the trip."""
    points, row_count, (last_non_null,) = _summarise_blocks(
        points, columns, _CARRY_LAST_NON_NULL
    )
    seeded = spread(
        _union_seed_rows(
            points,
            _propagate_summaries(
                last_non_null, _LEVELS_BY_SCOPE["trip"], columns, _CARRY_LAST_NON_NULL
            ),
        ),
        BLOCK_KEY,
        row_count,
    )
    window = _BLOCK_LEVEL.window()
    return _apply_window_and_deduplicate(
        seeded,
        window,
        {name: last(name, True).over(_cumulative_frame(window)) for name in columns},
    )


def with_running_total(
    points: DataFrame, name: str, value: Column, within: Scope = "trip"
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current point. ``points`` must be deduplicated."""
    points = with_block_key(points).withColumn(name, value.cast("long"))
    return (
        _union_seed_rows(
            points,
            _build_seed_rows(points, _LEVELS_BY_SCOPE[within], [name], _CARRY_TOTAL),
        )
        .withColumn(name, F.sum(name).over(_cumulative_frame(_BLOCK_LEVEL.window())))
        .filter(col("step").isNotNull())
    )


def with_sequence(points: DataFrame) -> DataFrame:
    """Deduplicate points and add ``seq``, a zero-based sequence number within each trip."""
    points = with_block_key(points)
    block_sizes = points.groupBy(*BLOCK_KEY).agg(
        size(collect_set("step")).cast("long").alias("seq")
    )
    seeded = _union_seed_rows(
        points,
        _propagate_summaries(
            block_sizes, _LEVELS_BY_SCOPE["trip"], ["seq"], _CARRY_TOTAL
        ),
    )
    window = _BLOCK_LEVEL.window()
    # Each block's seed row has rank 1, so points start at rank 2. Duplicates share a rank.
    seq = (
        coalesce(F.max("seq").over(_cumulative_frame(window)), lit(0))
        + dense_rank().over(window)
        - 2
    )
    return _apply_window_and_deduplicate(
        spread(seeded, BLOCK_KEY, estimate_point_count(points)), window, {"seq": seq}
    )


def join_trip_values(points: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner-join one row per trip to its points, using the block key to avoid skew from long trips."""
    per_block = (
        with_block_key(points)
        .select(*BLOCK_KEY)
        .distinct()
        .join(splittable(trips), "trip")
    )
    return _join_blocks(points, per_block, broadcast=False)


def join_block_values(points: DataFrame, per_block: DataFrame) -> DataFrame:
    """Inner-join one row per block to its points. A small ``per_block`` is broadcast to avoid shuffling points."""
    per_block = materialize(per_block)
    return _join_blocks(points, per_block, broadcast=fits_broadcast(per_block))


def aggregate_trips(
    points: DataFrame,
    measures: Mapping[str, Measure],
    linked: Sequence[str] = (),
    leg_totals: Mapping[str, Column] | None = None,
    leg_maxima: Mapping[str, Column] | None = None,
    leg_values: Mapping[str, Column] | None = None,
    skip_nulls: bool = False,
    per_block: bool = False,
) -> DataFrame:
    """Aggregate points and the legs between them in a single pass, returning one row per trip.

    Args:
        measures: Aggregations over the deduplicated points.
        linked: Columns available to leg expressions as ``<column>`` and ``previous_<column>``.
        leg_totals: Expressions to sum over the legs. Nulls count as 0, and a trip with no legs sums to 0.
        leg_maxima: Expressions to take the maximum of over the legs.
        leg_values: Intermediate columns computed once per leg, for use in the totals and maxima.
        skip_nulls: Use the last preceding non-null value for ``previous_<column>``.
        per_block: Repeat a trip's row for each of its blocks, with the ``BLOCK_KEY``, for ``join_block_values``.
    """
    leg_totals, leg_maxima, leg_values = (
        leg_totals or {},
        leg_maxima or {},
        dict(leg_values or {}),
    )
    first_reducer, carry_rule = (
        (first_known, _CARRY_LAST_NON_NULL)
        if skip_nulls
        else (first_value, _CARRY_PREVIOUS)
    )
    output_reducers = (
        {name: measure.reducer for name, measure in measures.items()}
        | dict.fromkeys(leg_totals, total)
        | dict.fromkeys(leg_maxima, highest)
    )
    boundary_reducers = dict.fromkeys(linked, first_reducer) | {
        f"_closing_{name}": carry_rule.summarise for name in linked
    }
    agg_exprs = [
        reducer(col(name), col("_rank")).alias(name)
        for name, reducer in (boundary_reducers | output_reducers).items()
    ]
    leg_terms = {
        name: coalesce(leg_expr, lit(0)) for name, leg_expr in leg_totals.items()
    }

    window = _BLOCK_LEVEL.window()
    lag_columns = {
        f"previous_{name}": carry_rule.from_earlier(name, window) for name in linked
    }
    partial_aggs = (
        _apply_window_and_deduplicate(_partition_by_block(points), window, lag_columns)
        .withColumns(leg_values)
        .withColumns(
            {name: measure.value for name, measure in measures.items()}
            | {f"_closing_{name}": col(name) for name in linked}
            | {"_rank": col("step"), **leg_terms, **leg_maxima}
        )
        .groupBy(*BLOCK_KEY)
        .agg(*agg_exprs)
    )
    block_aggs = partial_aggs = materialize(partial_aggs) if per_block else partial_aggs

    # Include the leg between consecutive partial aggregates, which neither of them covers.
    boundary_updates = {name: col(name) + term for name, term in leg_terms.items()}
    boundary_updates |= {
        name: greatest(name, leg_expr) for name, leg_expr in leg_maxima.items()
    }
    for level in _LEVELS_BY_SCOPE["trip"][1:]:
        window = level.window()
        lag_columns = {
            f"previous_{name}": carry_rule.from_earlier(f"_closing_{name}", window)
            for name in linked
        }
        ranked = partial_aggs.withColumns(
            lag_columns | {"_rank": row_number().over(window)}
        )
        partial_aggs = (
            ranked.withColumns(leg_values)
            .withColumns(boundary_updates)
            .groupBy(*level.keys)
            .agg(*agg_exprs)
        )
    trips = partial_aggs.select("trip", *output_reducers)
    return (
        block_aggs.select(*BLOCK_KEY).join(splittable(trips), "trip")
        if per_block
        else trips
    )


def collapse_runs(
    points: DataFrame,
    is_run_start: Column,
    measures: Mapping[str, Measure],
    within: Scope = "trip",
    skip_single_points: bool = False,
) -> DataFrame:
    """Aggregate each run of consecutive points into one row, with the ``segment`` and ``step`` of its first point.

    Args:
        points: Deduplicated points, usually from ``with_previous``.
        is_run_start: True on the first point of each run, including the first of each trip or segment.
        measures: Aggregations over the points of a run. A ``points`` count column is always included.
        within: Scope in which ``run`` is numbered from 0.
        skip_single_points: Filter out single-point runs early. ``run`` is then only meaningful for ordering.
    """
    window = _BLOCK_LEVEL.window()
    points = with_block_key(points).withColumn("_starts", is_run_start.cast("int"))
    if skip_single_points:
        is_single_point = col("_starts") * lead("_starts", default=0).over(window) == 1
        points = points.withColumn("_alone", is_single_point).filter(~col("_alone"))
    partial_runs = materialize(
        points.withColumn("_piece", F.sum("_starts").over(_cumulative_frame(window)))
        .groupBy(*BLOCK_KEY, "_piece")
        .agg(
            F.min("step").alias("step"),
            count("*").alias("points"),
            *(
                reducer(value, col("step")).alias(name)
                for name, (reducer, value) in measures.items()
            ),
        )
    )
    sort_key = struct("segment", "step")
    runs = (
        with_running_total(partial_runs, "_run", col("_piece") > 0, within)
        .groupBy(*_LEVELS_BY_SCOPE[within][-1].keys, "_run")
        .agg(
            F.min(sort_key).alias("_first"),
            F.sum("points").alias("points"),
            *(
                measure.reducer(col(name), sort_key).alias(name)
                for name, measure in measures.items()
            ),
        )
        .select("trip", (col("_run") - 1).alias("run"), "_first.*", "points", *measures)
    )
    return runs.filter(col("points") > 1) if skip_single_points else runs


def _partition_by_block(points: DataFrame) -> DataFrame:
    """Add the block key and partition by it, sized by estimated point count. Existing block partitioning is kept."""
    return (
        points
        if "_block" in points.columns
        else spread(with_block_key(points), BLOCK_KEY, estimate_point_count(points))
    )


def _join_blocks(points: DataFrame, per_block: DataFrame, broadcast: bool) -> DataFrame:
    points = with_block_key(points) if broadcast else _partition_by_block(points)
    value_columns = [name for name in per_block.columns if name not in BLOCK_KEY]
    # Spark overestimates a derived table's size, so without a hint it may broadcast the points if their files are small.
    hinted = per_block.hint("broadcast" if broadcast else "merge")
    return points.join(hinted, list(BLOCK_KEY)).select(*points.columns, *value_columns)


def _summarise_blocks(
    points: DataFrame, columns: Sequence[str], *carry_rules: _CarryRule
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Summarise all blocks in a single materialized pass.

    Return the points (deduplicated if skewed), the input row count and the block summaries for each carry rule.
    """
    points = with_block_key(points)
    summary_structs = {
        f"_carry_{i}": struct(
            *(
                carry_rule.summarise(col(name), col("step")).alias(name)
                for name in columns
            )
        )
        for i, carry_rule in enumerate(carry_rules)
    }
    agg_exprs = (value.alias(name) for name, value in summary_structs.items())
    summaries = materialize(
        points.groupBy(*BLOCK_KEY).agg(count("*").alias("_rows"), *agg_exprs)
    )
    row_count, max_block_rows = summaries.agg(F.sum("_rows"), F.max("_rows")).first()
    is_skewed = (max_block_rows or 0) > 2 << settings.get_block_bits(
        points.sparkSession
    )
    rule_summaries = [
        summaries.select(*BLOCK_KEY, f"{name}.*") for name in summary_structs
    ]
    return (
        deduplicate_points(points) if is_skewed else points,
        row_count or 0,
        rule_summaries,
    )


def _build_seed_rows(
    df: DataFrame,
    levels: Sequence[_WindowLevel],
    columns: Sequence[str],
    carry_rule: _CarryRule,
    backwards: bool = False,
) -> DataFrame:
    """Build one seed row per first-level group, summarising all rows that precede the group.

    Seed rows lack the level's order columns, so they sort first after a union with the group.
    """
    level = levels[0]
    agg_exprs = [
        carry_rule.summarise(col(name), level.position()).alias(name)
        for name in columns
    ]
    return _propagate_summaries(
        df.groupBy(*level.keys).agg(*agg_exprs), levels, columns, carry_rule, backwards
    )


def _propagate_summaries(
    summaries: DataFrame,
    levels: Sequence[_WindowLevel],
    columns: Sequence[str],
    carry_rule: _CarryRule,
    backwards: bool = False,
) -> DataFrame:
    """Replace each first-level group's summary with that of all preceding groups (an exclusive prefix scan)."""
    level, parent_level, *higher_levels = levels
    if higher_levels:
        summaries = _union_seed_rows(
            summaries,
            _build_seed_rows(summaries, levels[1:], columns, carry_rule, backwards),
        )
    carry_exprs = [
        carry_rule.from_earlier(name, parent_level.window(backwards)).alias(name)
        for name in columns
    ]
    return summaries.select(*level.keys, *carry_exprs).filter(
        col(parent_level.order[0]).isNotNull()
    )


def _apply_window_and_deduplicate(
    points: DataFrame, window: WindowSpec, columns: Mapping[str, Column]
) -> DataFrame:
    """Add the window ``columns``, reusing the same sort to drop seed rows and duplicate points."""
    is_seed_or_duplicate = lag("step").over(window).eqNullSafe(col("step"))
    return (
        points.withColumns({**columns, "_repeats": is_seed_or_duplicate})
        .filter(~col("_repeats"))
        .drop("_repeats")
    )


def _union_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    return df.unionByName(seeds, allowMissingColumns=True)
