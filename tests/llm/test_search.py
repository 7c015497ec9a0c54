"""Tests for MaxScore top-k search, checked against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import sort_rows
from wayfold.llm.arrays import Ragged
from wayfold.llm.search import InvertedIndex, quantize, top_k

VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    result = []
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scores = [
            (-sum(query.get(t, 0) * w for t, w in zip(*row)), vec_id)
            for vec_id, *row in vectors
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(result)


@pytest.mark.parametrize("weights", [(-2, -1, 0, 1, 2), (1, 1, 1, 2, 3, 50)])
def test_sparse_vectors_with_ties_over_many_shards(spark, weights):
    rng = random.Random(0)
    term_lists = [rng.sample(range(30), rng.randint(0, 9)) for _ in range(400)]
    rows = [
        (vec_id, terms, rng.choices(weights, k=len(terms)))
        for vec_id, terms in enumerate(term_lists)
    ]
    rows += [rows[3], *((vec_id, *rows[10][1:]) for vec_id in range(400, 600))]
    queries = [*rows[:400:10], (999, [77], [5]), (998, list(range(30)), [-1] * 30)]
    invalid_rows = [(None, [1], [900]), (700, None, None), (701, [1, 2], [900, None])]
    vectors_df = spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA).withColumns(
        {"score": lit("x"), "shard": lit("x")}
    )
    result_df = top_k(
        spark.createDataFrame(queries + queries[:2], VECTOR_SCHEMA),
        vectors_df,
        k=4,
        shard_rows=30,
        block_rows=25,
    )
    assert sort_rows(result_df) == brute_force_top_k(queries, rows, 4)


def test_finds_row_that_reaches_threshold_only_with_low_weight_term():
    index = InvertedIndex(
        Ragged(np.array([0, 1, 0, 1]), np.array([0, 2, 3, 4])), np.array([9, 1, 9, 1])
    )
    rows, scores = index.reaching(np.array([0, 1]), np.array([1, 1]), floor=10)
    assert (rows.tolist(), scores.tolist()) == ([0], [10])


def test_duplicate_term_weights_are_summed():
    index = InvertedIndex(
        Ragged(np.array([0, 1, 1, 0, 1]), np.array([0, 3, 5])),
        np.array([9, 1, 1, 9, 1]),
    )
    rows, scores = index.reaching(np.array([0, 1, 1]), np.array([1, 1, 1]), floor=13)
    assert (rows.tolist(), scores.tolist()) == ([0], [13])


def test_edge_case_embeddings(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(
            [*rows, (7, [-1.0] * 5000)], "vec_id long, embedding array<float>"
        )
    )
    assert sort_rows(top_k(vectors_df.filter("vec_id = 0"), vectors_df)) == [
        (0, 1, 1, 32768),
        (0, 2, 2, 0),
        (0, 3, 7, -32512),
    ]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1], [1])], VECTOR_SCHEMA)
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == []
    )
