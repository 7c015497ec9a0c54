"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Vectors are hash-partitioned into shards, each with an inverted index. Query terms are sorted by the upper
bound on their score contribution. Terms whose bounds sum to less than the score threshold are
non-essential. Only the essential terms' posting lists are traversed; non-essential lists are just probed
for candidates that can still reach the threshold.

Shards are searched in batches of increasing size, and the top scores so far set the threshold for the
next batch. Later shards therefore prune more candidates and return very few results to merge.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from wayfold.llm.arrays import Ragged, changes
from wayfold.scratch import materialize_to_parquet

_BATCH_GROWTH_FACTOR = 16
_NO_SCORE_THRESHOLD = -(2**63)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) to integer vectors, where term ``d`` has weight ``floor(scale * x[d])``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(is_finite).select(
        "vec_id",
        transform("embedding", lambda _, dimension: dimension).alias("terms"),
        transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and the integer arrays ``terms`` and ``weights``. Weights may be negative.
    Missing terms have weight 0, so vectors may be empty or differ in length. Weights of duplicate terms
    in a vector are summed. Scores must fit in 64 bits. Each task holds ``shard_rows`` vectors and
    ``block_rows`` queries at a time.

    Ties are broken by the smaller id, and a query returns fewer than ``k`` rows if there are too few vectors.
    Rows with a null in any of the three columns are ignored. Duplicate vectors are returned as separate
    hits, while queries are deduplicated. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    vectors = materialize_to_parquet(
        vectors.withColumn("row", monotonically_increasing_id()), "vectors"
    )
    queries = materialize_to_parquet(
        queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    n_shards = max(
        math.ceil(vectors.count() / shard_rows),
        spark.sparkContext.defaultParallelism + 1,
    )
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = vectors.withColumn("shard", pmod(F.hash("row"), lit(n_shards)))
    queries = queries.withColumn("block", pmod(F.hash("query"), lit(n_blocks)))

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, exclude_self)

    schema = "query long, query_id long, vec_id long, score long"
    top_hits = spark.createDataFrame([], f"{schema}, rank int")
    by_score = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    first = 0
    while first < n_shards:
        last = min(max(first * _BATCH_GROWTH_FACTOR, 1), n_shards) - 1
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query", "score AS floor", "vec_id AS floor_id"
        )
        inputs = (
            queries.join(thresholds, "query", "left").withColumn(
                "shard", explode(sequence(lit(first), lit(last)))
            ),
            vectors.filter(col("shard").between(first, last)).withColumn(
                "block", explode(sequence(lit(0), lit(n_blocks - 1)))
            ),
        )
        query_groups, vector_groups = (
            df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        hits = (
            query_groups.cogroup(vector_groups)
            .applyInArrow(search, schema)
            .unionByName(top_hits.drop("rank"))
        )
        top_hits = materialize_to_parquet(
            hits.withColumn("rank", row_number().over(by_score)).filter(
                col("rank") <= k
            ),
            "top",
        )
        first = last + 1
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    terms, weights = (
        col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    )
    is_valid = (size(terms) == size(weights)) & forall(
        concat(terms, weights), lambda x: x.isNotNull()
    )
    return df.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"), terms, weights
    )


class InvertedIndex:
    """Posting lists for one shard, mapping each term to its sorted row indices and their weights."""

    def __init__(self, terms: Ragged, weights: np.ndarray):
        order = np.argsort(terms.values, kind="stable")
        sorted_terms = terms.values[order]
        row_ids = terms.owners()[order]
        distinct_idx = np.flatnonzero(changes(sorted_terms) | changes(row_ids))
        weights = np.add.reduceat(weights[order], distinct_idx)
        self._terms, starts = np.unique(sorted_terms[distinct_idx], return_index=True)
        rows = Ragged(row_ids[distinct_idx], np.append(starts, len(distinct_idx)))
        self._postings = list(zip(rows, rows.holding(weights)))
        self._extremes = np.stack(
            [rows.reduce(weights, ufunc) for ufunc in (np.minimum, np.maximum)]
        )
        self._size = len(terms)

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose inner product with the query is at least ``floor``, and their scores."""
        term_indices = np.searchsorted(self._terms, terms)
        is_indexed = term_indices < np.searchsorted(self._terms, terms, "right")
        term_indices, weights = term_indices[is_indexed], weights[is_indexed]
        upper_bounds = (self._extremes[:, term_indices] * weights).max(
            axis=0, initial=0
        )
        order = np.argsort(-upper_bounds)
        # Upper bound on the combined score contribution of each term and all later terms.
        remaining_bounds = np.append(upper_bounds[order][::-1].cumsum()[::-1], 0)
        n_essential = np.count_nonzero(remaining_bounds[:-1] >= floor)
        postings = [
            (*self._postings[idx], weight)
            for idx, weight in zip(term_indices[order].tolist(), weights[order])
        ]

        scores = np.zeros(self._size, np.int64)
        for rows, values, weight in postings[:n_essential]:
            scores[rows if len(rows) < self._size else slice(None)] += values * weight
        candidates = np.flatnonzero(scores + remaining_bounds[n_essential] >= floor)
        scores = scores[candidates]
        for (rows, values, weight), remaining_bound in zip(
            postings[n_essential:], remaining_bounds[n_essential + 1 :]
        ):
            if not len(candidates):
                break
            scores += self._probe(rows, values, candidates) * weight
            competitive = np.flatnonzero(scores >= floor - remaining_bound)
            candidates = candidates[competitive]
            scores = scores[competitive]
        return candidates, scores

    def _probe(
        self, rows: np.ndarray, values: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Look up a term's weight for each candidate row, skipping the binary search if every row has the term."""
        if len(rows) == self._size:
            return values[candidates]
        positions = rows.searchsorted(candidates)
        return values.take(positions, mode="clip") * (
            rows.take(positions, mode="clip") == candidates
        )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    index = InvertedIndex(
        Ragged.from_lists(shard["terms"]), Ragged.from_lists(shard["weights"]).values
    )
    vec_ids, hits = shard["vec_id"].to_numpy(), []
    for query, query_id, floor, floor_id, terms, weights in zip(
        query_block["query"].to_pylist(),
        query_block["vec_id"].to_pylist(),
        query_block["floor"].fill_null(_NO_SCORE_THRESHOLD).to_pylist(),
        query_block["floor_id"].fill_null(0).to_pylist(),
        Ragged.from_lists(query_block["terms"]),
        Ragged.from_lists(query_block["weights"]),
    ):
        rows, scores = index.reaching(terms, weights, floor)
        # Heavily duplicated vectors tie with the threshold in every shard. Merge only those that win the tie-break.
        is_competitive = (scores > floor) | (vec_ids[rows] < floor_id)
        if exclude_self:
            is_competitive &= vec_ids[rows] != query_id
        rows, scores = rows[is_competitive], scores[is_competitive]
        top_indices = np.lexsort((vec_ids[rows], -scores))[:k]
        hits += [
            (query, query_id, *hit)
            for hit in zip(vec_ids[rows[top_indices]], scores[top_indices])
        ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 4).T),
        ["query", "query_id", "vec_id", "score"],
    )
