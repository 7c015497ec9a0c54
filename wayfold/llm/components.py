"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from wayfold.llm.arrays import splitmix64
from wayfold.scratch import materialize_to_parquet


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a ``component``, the id of one of that component's nodes.

    Each iteration hash-partitions the edges evenly, regardless of node degree. Each task contracts its local
    components to the node with the lowest random priority, and edges between contracted nodes carry over to
    the next iteration. This takes a logarithmic number of iterations, each of which materializes its results.
    """
    labels = None
    for seed in itertools.count():
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        partitioned = edges.select(
            "a", "b", pmod(xxhash64("a", "b", lit(seed)), lit(num_tasks)).alias("task")
        )
        local_roots = partitioned.groupBy("task").applyInArrow(
            lambda partition: _contract_edges(partition, seed),
            "node long, root long, priority long",
        )
        roots = materialize_to_parquet(
            local_roots.groupBy("node").agg(
                min_by("root", "priority").alias("component")
            ),
            "roots",
        )
        labels = (
            roots
            if labels is None
            else materialize_to_parquet(
                relabel(labels, roots, "component"), "components"
            )
        )
        if num_tasks == 1:
            return labels
        cross_edges = relabel(relabel(edges, roots, "a"), roots, "b").filter(
            col("a") != col("b")
        )
        edges = materialize_to_parquet(
            cross_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct(),
            "links",
        )


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    joined = df.join(
        labels.select(col("node").alias(column), col("component").alias("label")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)


def _contract_edges(edges: pa.Table, seed: int) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities = splitmix64(endpoints.view(np.uint64), seed).view(np.int64)
    priorities, first_indices, ranks = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    parent = np.arange(len(priorities))
    a, b = np.split(ranks, 2)
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    nodes = endpoints[first_indices]
    return pa.table(
        {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
    )
