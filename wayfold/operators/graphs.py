"""Connected components, shortest paths and PageRank.

Advancing one hop per Spark job would take hundreds of jobs on a map. Each algorithm here splits the graph
into partitions of bounded size, solves each partition locally in its own task, and iterates only
for links that cross partitions (Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'",
VLDB 2013). Each iteration ends with a checkpoint, and iterations continue until convergence.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, struct

from wayfold.functions.grid import CELL_COLUMNS, cell_id, tile_key
from wayfold.operators.frames import union_by_name
from wayfold.scratch import materialize

_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_cells(cells: DataFrame, tile_bits: int = 8) -> DataFrame:
    """Add ``component``, the minimum ``cell_id`` in each cell's connected component (adjacent by side or corner).

    Each iteration merges adjacent components within a tile, then makes the tiles eight times as wide. Later
    iterations process only links that previously crossed a tile boundary, and a few cover the whole map.
    """
    y, x = map(col, CELL_COLUMNS)
    labelled = materialize(cells.withColumn("component", cell_id(y, x)))
    neighbour_id = explode(
        array(*(cell_id(y + dy, x + dx) for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    links = labelled.select(
        col("component").alias("a"),
        neighbour_id.alias("b"),
        col("component").alias("at"),
    )
    links = materialize(
        links.join(labelled.select(col("component").alias("b")), "b", "left_semi")
    )
    for bits in itertools.count(tile_bits, 3):
        if links.isEmpty():
            return labelled
        candidate_labels = links.groupBy(tile_key(col("at"), bits)).applyInPandas(
            _union_find, "old long, new long"
        )
        label_mapping = materialize(
            candidate_labels.groupBy("old").agg(F.min("new").alias("new"))
        )
        labelled = _relabel(labelled, label_mapping, ["component"])
        unmerged_links = _relabel(links, label_mapping, ["a", "b"]).where(
            col("a") != col("b")
        )
        links = materialize(
            unmerged_links.groupBy("a", "b").agg(F.min("at").alias("at"))
        )


def _relabel(
    df: DataFrame, label_mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for name in columns:
        joined = df.join(label_mapping.withColumnRenamed("old", name), name, "left")
        df = joined.withColumn(name, coalesce("new", name)).select(*df.columns)
    return df


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find over the links of one tile."""
    parents = {}

    def find_root(label: int) -> int:
        while (parent := parents.setdefault(label, label)) != label:
            parents[label] = label = parents[parent]
        return label

    for a, b in zip(links.a.tolist(), links.b.tolist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return pd.DataFrame(
        [(label, find_root(label)) for label in list(parents)], columns=["old", "new"]
    )


def shortest_paths(
    links: DataFrame, sources: DataFrame, tile_bits: int = 7
) -> DataFrame:
    """Compute the minimum ``cost`` of reaching each ``node`` from any of the ``sources``.

    ``links`` has ``node``, ``target`` and a positive ``cost``; ``sources`` has ``node``. Nodes are
    ``cell_id``s. Takes roughly one iteration per tile boundary crossed by a shortest path.
    """
    tile = tile_key(col("node"), tile_bits)
    crosses_tile = tile != tile_key(col("target"), tile_bits)
    links = materialize(
        links.select(
            "node", "target", "cost", tile.alias("tile"), crosses_tile.alias("leaves")
        )
    )
    distances = materialize(
        sources.select("node", lit(0.0).alias("cost"), lit(True).alias("is_open"))
    )
    while not (
        frontier := distances.where("is_open").withColumn("tile", tile)
    ).isEmpty():
        active_links = links.join(frontier, "tile", "left_semi").groupBy("tile")
        updates = (
            frontier.groupBy("tile")
            .cogroup(active_links)
            .applyInPandas(_search_tile, distances.schema)
        )
        # Break ties in favour of the closed row, so only a strictly lower cost reopens a node.
        candidates = union_by_name(distances.withColumn("is_open", lit(False)), updates)
        min_costs = candidates.groupBy("node").agg(
            F.min(struct("cost", "is_open")).alias("best")
        )
        distances = materialize(min_costs.select("node", "best.*"))
    return distances.drop("is_open")


def _search_tile(entries: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm from one tile's entry nodes. Nodes reached outside the tile are marked open."""
    adjacency = defaultdict(list)
    for node, target, cost in zip(
        links.node.tolist(), links.target.tolist(), links.cost.tolist()
    ):
        adjacency[node].append((cost, target))
    queue = sorted(zip(entries.cost.tolist(), entries.node.tolist()))
    min_costs = {}
    while queue:
        path_cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = path_cost
            for cost, target in adjacency[node]:
                heapq.heappush(queue, (path_cost + cost, target))
    distances = pd.DataFrame(
        {"node": list(min_costs), "cost": list(min_costs.values())}
    )
    return distances.assign(is_open=distances.node.isin(links.target[links.leaves]))


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    part_size: int = 2048,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with total error within ``tolerance``.

    ``links`` has ``node``, ``target`` and ``weight``. Nodes are integers partitioned by range, so give
    related nodes nearby ids. A random walk starts at every node and terminates with probability
    ``1 - damping`` at each step, or at a dangling node; a node's PageRank is its share of all visits.
    Each iteration advances the walks until they terminate or leave their partition.
    """
    partition_id = floor(col("node") / part_size).alias("part")
    out_weights = links.groupBy("node").agg(F.sum("weight").alias("total"))
    probability = (damping * col("weight") / col("total")).alias("chance")
    crosses_partition = (partition_id != floor(col("target") / part_size)).alias(
        "leaves"
    )
    transitions = materialize(
        links.join(out_weights, "node").select(
            "node", "target", probability, partition_id, crosses_partition
        )
    )
    state = nodes.select("node", lit(0.0).alias("visits"), lit(1.0).alias("waiting"))
    while True:
        residuals = (
            state.where(col("waiting") > 0)
            .select("node", "waiting", partition_id)
            .groupBy("part")
        )
        updates = residuals.cogroup(transitions.groupBy("part")).applyInPandas(
            _propagate_partition_rank, state.schema
        )
        contributions = union_by_name(
            state.withColumn("waiting", lit(0.0)), updates
        ).groupBy("node")
        state = materialize(
            contributions.agg(
                F.sum("visits").alias("visits"), F.sum("waiting").alias("waiting")
            )
        )
        total_visits, total_residual = state.agg(
            F.sum("visits"), F.sum("waiting")
        ).first()
        if (
            not total_residual
            or 2 * total_residual / (1 - damping) <= tolerance * total_visits
        ):
            return state.select(
                "node", (col("visits") / lit(total_visits)).alias("score")
            )


def _propagate_partition_rank(
    waiting: pd.DataFrame, steps: pd.DataFrame
) -> pd.DataFrame:
    """Propagate the residual rank in ``waiting`` through one partition, returning visits and outgoing residuals."""
    nodes = np.unique(np.concatenate([waiting.node, steps.node, steps.target]))

    def propagate(residuals: np.ndarray, transitions: pd.DataFrame) -> np.ndarray:
        return np.bincount(
            transitions.target,
            residuals[transitions.node] * transitions.chance,
            len(nodes),
        ).astype(float)

    steps = steps.assign(
        node=nodes.searchsorted(steps.node), target=nodes.searchsorted(steps.target)
    )
    local_transitions = steps[~steps.leaves]
    residuals = np.bincount(
        nodes.searchsorted(waiting.node), waiting.waiting, len(nodes)
    )
    visits = np.zeros(len(nodes))
    while residuals.sum() > 1e-16 * visits.sum():
        visits += residuals
        residuals = propagate(residuals, local_transitions)
    return pd.DataFrame(
        {
            "node": nodes,
            "visits": visits,
            "waiting": propagate(visits, steps[steps.leaves]),
        }
    )
