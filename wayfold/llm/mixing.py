"""Mixing a corpus to target shares of its tokens, along several dimensions at once.

The documents fall into cells, one per combination of source, language, topic or whatever else is named.
Iterative proportional fitting rakes the cells' token weights until every dimension has its target shares
(Deming and Stephan, 1940), without letting a cell exceed what it can supply (Deville and Särndal, 1992).
Each document is then drawn at the calibrated rate of its cell.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wayfold.llm.topics import fit_topic_model
from wayfold.llm.words import count_words
from wayfold.operators.sizing import broadcast_if_small, fits_broadcast, splittable
from wayfold.scratch import materialize_to_parquet

MISSING = "(missing)"
OTHER_CATEGORY = "(other)"

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-10
# A goal out of reach would raise its cells' wishes for ever, so they stop at this multiple of the highest rate.
_MAX_UNCAPPED_RATE = 1e6


@dataclass(frozen=True)
class Mixture:
    """The ``rates`` at which to draw the cells, a table with the dimensions, ``tokens`` and ``rate``.

    In a dimension that has ``named`` values, all others count as ``OTHER``.
    """

    dimensions: Mapping[str, Column]
    tokens: Column
    named: Mapping[str, Sequence[str]]
    rates: DataFrame

    @property
    def cells(self) -> pd.DataFrame:
        """All ``rates`` in local memory, for inspection."""
        return self.rates.orderBy(*self.dimensions).toArrow().to_pandas()

    def expected_shares(self, dimension: str) -> dict[str, float]:
        """The shares that the rates lead to. They are the targets, unless the corpus can't supply those."""
        sums = self.rates.groupBy(dimension).agg(F.sum(col("tokens") * col("rate")))
        drawn = pd.Series(dict(sums.collect()), dtype=float)
        return (drawn / drawn.sum()).to_dict()

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Each of ``docs`` as the struct ``row``, with its dimensions, ``tokens``, ``rate`` and drawn ``copies``.

        A rate of 0.3 gives one copy with that probability, and a rate of 2.3 two copies more. The luck of a
        row depends only on ``seed``, ``doc_id`` and ``text``, so repeated rows and repeated runs agree.
        """
        names = list(self.dimensions)
        rows = _collapse_other_values(
            _select_dimensions_and_tokens(
                docs, self.dimensions, self.tokens, struct("*").alias("row")
            ),
            self.named,
        )
        rated = rows.join(
            broadcast_if_small(self.rates.drop("tokens")), names, "left"
        ).fillna({"rate": 0.0})
        luck = pmod(xxhash64(lit(seed), "row.doc_id", "row.text"), lit(1 << 40)) / (
            1 << 40
        )
        return rated.select(
            "row", *names, "tokens", "rate", floor(col("rate") + luck).alias("copies")
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The drawn rows of ``docs``, each as often as it was drawn."""
        copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self.draw(docs, seed).select("row", copies).select("row.*")


def calibrate_mixture(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    size: float = 0.5,
    max_rate: float = 1.0,
    temperature: float = 2.0,
    max_values: int | None = None,
) -> Mixture:
    """Find rates that draw ``size`` times the corpus's ``tokens``, in the shares that ``targets`` gives.

    ``targets`` maps a dimension to weights for its values, as text. Null is the value ``MISSING``. Unnamed
    values together are ``OTHER``, which weighs 0 unless it is named. A dimension without targets has its own
    shares flattened to the power ``1 / temperature``: every value gets a target, however many there are.
    Only if ``max_values`` is given do all but that many largest share one target, as ``OTHER``.

    No rate exceeds ``max_rate``; a value with too few tokens gives all it has and falls short. Targets for
    absent values go to the others in proportion. Null or negative token counts are 0, and such documents
    are drawn with their cell. Repeated rows count as often as they come, and no documents give no cells.
    """
    described = _select_dimensions_and_tokens(docs, dimensions, tokens)
    totals = materialize_to_parquet(
        described.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "cells"
    )
    named, weights = {}, {}
    for name in dimensions:
        if given := (targets or {}).get(name):
            named[name] = list(given)
            rows = [(value, float(weight)) for value, weight in given.items()]
            weights[name] = docs.sparkSession.createDataFrame(
                rows, f"`{name}` string, _weight double"
            )
            continue
        weights[name] = totals.groupBy(name).agg(
            F.pow(F.sum("tokens"), 1 / temperature).alias("_weight")
        )
        if max_values is not None:
            named[name] = [
                row[0]
                for row in weights[name].orderBy(desc("_weight"), name).take(max_values)
            ]
            weights[name] = _sum_by_collapsed_dimensions(
                weights[name], {name: named[name]}, "_weight"
            )
    cells = (
        materialize_to_parquet(
            _sum_by_collapsed_dimensions(totals, named, "tokens"), "cells"
        )
        if named
        else totals
    )
    rake_cells = _rake_in_memory if fits_broadcast(cells) else rake_table
    return Mixture(
        dimensions, tokens, named, rake_cells(cells, weights, size, max_rate)
    )


def balanced_mixture(docs: DataFrame, **options) -> Mixture:
    """``calibrate`` by ``source``, ``lang`` and a topic learned from the texts, with words as tokens."""
    dimensions = {
        "source": col("source"),
        "lang": col("lang"),
        "topic": fit_topic_model(docs).assign("text", "lang"),
    }
    return calibrate_mixture(docs, dimensions, count_words("text"), **options)


def rake(
    tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    size: float,
    max_rate: float,
    sweeps: int = _MAX_ITERATIONS,
    tolerance: float = _TOLERANCE,
) -> np.ndarray:
    """The rate of each cell. A margin gives each cell's value as a number, and the weight of each value."""
    goals = []
    for codes, weights in margins:
        weights = weights * (np.bincount(codes, tokens, len(weights)) > 0)
        goals.append(size * tokens.sum() * weights / (weights.sum() or 1))

    wishes = np.full(len(tokens), float(size))
    for _ in range(sweeps):
        before = np.minimum(wishes, max_rate)
        for (codes, _), goal in zip(margins, goals):
            drawn = np.bincount(codes, tokens * np.minimum(wishes, max_rate), len(goal))
            factors = np.divide(goal, drawn, out=np.zeros_like(goal), where=drawn > 0)
            wishes = np.minimum(wishes * factors[codes], _MAX_UNCAPPED_RATE * max_rate)
        if np.abs(np.minimum(wishes, max_rate) - before).max(initial=0) < tolerance:
            break
    return np.minimum(wishes, max_rate)


def rake_table(
    cells: DataFrame,
    weights: Mapping[str, DataFrame],
    size: float,
    max_rate: float,
    sweeps: int = _MAX_ITERATIONS,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """``cells`` with the ``rate`` that ``rake`` gives them, for a table of any size.

    ``weights`` has a table for each dimension, with its values and their ``_weight``.
    """
    budget = size * (cells.agg(F.sum("tokens")).first()[0] or 0)
    goals = {
        name: _target_token_counts(cells, name, weighted, budget)
        for name, weighted in weights.items()
    }
    # A dimension has a factor for each goal, so measuring the goals settles the joins of all sweeps.
    for_join = {
        name: broadcast if fits_broadcast(goal) else splittable
        for name, goal in goals.items()
    }
    rate = least("_wish", lit(float(max_rate)))
    factor = when(col("_drawn") > 0, col("_goal") / col("_drawn")).otherwise(0.0)
    scaled = least(col("_wish") * col("_factor"), lit(_MAX_UNCAPPED_RATE * max_rate))

    raked = cells.withColumn("_wish", lit(float(size)))
    for _ in range(sweeps):
        raked = raked.withColumn("_before", rate)
        for name, goal in goals.items():
            drawn = raked.groupBy(name).agg(F.sum(col("tokens") * rate).alias("_drawn"))
            factors = materialize_to_parquet(
                drawn.join(goal, name).select(name, factor.alias("_factor")), "factors"
            )
            raked = (
                raked.join(for_join[name](factors), name)
                .withColumn("_wish", scaled)
                .drop("_factor")
            )
        moved = F.abs(rate - col("_before")) >= tolerance
        raked = materialize_to_parquet(
            raked.select(*cells.columns, "_wish", moved.alias("_moved")), "wishes"
        )
        if raked.where("_moved").isEmpty():
            break
    return raked.select(*cells.columns, rate.alias("rate"))


def _target_token_counts(
    cells: DataFrame, name: str, weights: DataFrame, budget: float
) -> DataFrame:
    """Each value's part of the ``budget``, shared out by weight among the values that have tokens."""
    supply = (
        cells.groupBy(name)
        .agg(F.sum("tokens").alias("tokens"))
        .join(weights, name, "left")
    )
    weight = coalesce(when(col("tokens") > 0, col("_weight")), lit(0.0))
    total = supply.agg(F.sum(weight)).first()[0] or 1
    return materialize_to_parquet(
        supply.select(name, (budget * weight / total).alias("_goal")), "goals"
    )


def _rake_in_memory(
    cells: DataFrame, weights: Mapping[str, DataFrame], size: float, max_rate: float
) -> DataFrame:
    """What ``rake_table`` gives, without its jobs for every sweep, for ``cells`` that measure small."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in weights])
    margins = []
    for name, weighted in weights.items():
        codes, values = pd.factorize(table[name].to_pandas())
        weight = weighted.toArrow().to_pandas().set_index(name)["_weight"]
        margins.append((codes, weight.reindex(values, fill_value=0.0).to_numpy(float)))
    rates = rake(table["tokens"].to_numpy().astype(float), margins, size, max_rate)
    return materialize_to_parquet(
        cells.sparkSession.createDataFrame(
            table.append_column("rate", pa.array(rates))
        ),
        "rates",
    )


def _select_dimensions_and_tokens(
    docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column, *more: Column
) -> DataFrame:
    labels = (
        coalesce(value.cast("string"), lit(MISSING)).alias(name)
        for name, value in dimensions.items()
    )
    return docs.select(
        *more, *labels, greatest(tokens.cast("long"), lit(0)).alias("tokens")
    )


def _collapse_other_values(
    rows: DataFrame, named: Mapping[str, Sequence[str]]
) -> DataFrame:
    return rows.withColumns(
        {
            name: when(col(name).isin(list(values)), col(name)).otherwise(
                OTHER_CATEGORY
            )
            for name, values in named.items()
        }
    )


def _sum_by_collapsed_dimensions(
    rows: DataFrame, named: Mapping[str, Sequence[str]], amount: str
) -> DataFrame:
    return (
        _collapse_other_values(rows, named)
        .groupBy(*rows.drop(amount).columns)
        .agg(F.sum(amount).alias(amount))
    )
