"""Partitioned graph algorithms, checked against in-memory reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import make_dataframe, read_table_rows
from tests.compare import assert_same_rows, run_reference_sql
from wayfold.functions.grid import cell_from_id
from wayfold.operators import graphs
from wayfold.queries import maps, reports


def shortest_path_costs(edges: dict[tuple, float], source) -> dict:
    costs, changed = {source: 0.0}, True
    while changed:
        changed = False
        for (node, target), cost in edges.items():
            if costs.get(node, math.inf) + cost < costs.get(target, math.inf):
                costs[target], changed = costs[node] + cost, True
    return costs


def stationary_distribution(weights: Counter) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[node, target] for target in nodes] for node in nodes], dtype=float
    )
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * adjacency / np.maximum(out_weights, 1) + 0.15 / len(nodes),
        1 / len(nodes),
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0].tolist()))


def test_connected_components_merge_across_tiles(spark):
    rng = random.Random(1)
    cells = {cell for cell in product(range(-12, 12), repeat=2) if rng.random() < 0.36}
    cells |= {(40 + x % 2, x) for x in range(-150, 150)}
    components = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            if (cell := stack.pop()) in cells and cell not in components:
                components[cell] = root
                stack += [
                    (cell[0] + dy, cell[1] + dx)
                    for dy, dx in product((-1, 0, 1), repeat=2)
                ]

    labelled_df = graphs.label_connected_cells(
        make_dataframe(spark, cells, "cell_y bigint, cell_x bigint"), tile_bits=2
    )
    result_df = labelled_df.select("cell_y", "cell_x", *cell_from_id(col("component")))
    assert_same_rows(result_df, [(*cell, *root) for cell, root in components.items()])


def test_shortest_paths_can_reenter_tiles(spark):
    rng = random.Random(2)
    edges = {
        (rng.randrange(40), rng.randrange(45)): rng.uniform(1, 50) for _ in range(150)
    }
    edges_df = make_dataframe(
        spark,
        [(*edge, cost) for edge, cost in edges.items()],
        "node bigint, target bigint, cost double",
    )
    costs_df = graphs.shortest_paths(
        edges_df, make_dataframe(spark, [(0,)], "node bigint"), tile_bits=4
    )
    assert_same_rows(costs_df, shortest_path_costs(edges, 0).items())


def test_page_rank_converges_across_partitions(spark):
    rng = random.Random(3)
    weights = Counter(
        (n + rng.randrange(7), n + rng.randrange(8))
        for n in (0, 8, 16)
        for _ in range(150)
    )
    weights.update([(1, 9), (10, 2), (11, 20), (3, 30)])
    expected = stationary_distribution(weights)
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(spark, rows, "node bigint, target bigint, weight bigint")
    nodes_df = make_dataframe(spark, [(node,) for node in expected], "node bigint")
    assert_same_rows(
        graphs.page_rank(nodes_df, edges_df, part_size=8), expected.items()
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_suburb_flow_rank(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    endpoints = [
        tuple(row.values())[1:] for row in run_reference_sql(input_dir, "trip_suburbs")
    ]
    od_pairs = [(names[:2], names[2:]) for names in endpoints if None not in names]
    departures, arrivals = map(Counter, zip(*od_pairs))
    ranks = stationary_distribution(Counter(od_pairs))
    expected = [
        (*node, departures[node], arrivals[node], rank) for node, rank in ranks.items()
    ]
    assert_same_rows(reports.suburb_flow_rank(spark, input_dir), expected)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_travel_time_reach(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = read_table_rows(input_dir, "track_points")
    edge_durations = defaultdict(list)
    for points in brute_force.group_by_segment(rows, timed=True).values():
        cell_entries = [
            (cell, next(group).time)
            for cell, group in groupby(points, key=lambda point: point.cell(200))
        ]
        for (cell, time), (next_cell, next_time) in pairwise(cell_entries):
            if 0 < (seconds := (next_time - time).total_seconds()) <= 600:
                edge_durations[cell, next_cell].append(seconds)
    origin_counts = Counter(
        points[0].cell(200)
        for points in brute_force.group_by_trip(rows, timed=True).values()
    )
    busiest_origin = max(sorted(origin_counts), key=origin_counts.get)
    costs = shortest_path_costs(
        {edge: fmean(seconds) for edge, seconds in edge_durations.items()},
        busiest_origin,
    )
    assert_same_rows(
        maps.travel_time_reach(spark, input_dir),
        [(*cell, cost) for cell, cost in costs.items()],
    )
