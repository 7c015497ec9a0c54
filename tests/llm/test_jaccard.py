"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

from tests.llm.samples import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    random_text,
)
from wayfold.llm.components import connected_components
from wayfold.llm.jaccard import drop_near_duplicates, jaccard_join


def shingle_set(text: str | None, shingle_words: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    }


def groups(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def brute_force_components(rows, shingle_words=5, threshold=0.75) -> list[tuple]:
    shingles = [shingle_set(text, shingle_words) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    return [
        (
            doc_id,
            len(doc_shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            len(component),
        )
        for (doc_id, _), doc_shingles, component in zip(
            rows, shingles, groups(len(rows), edges)
        )
    ]


def near_duplicate_rows() -> list[tuple[int, str]]:
    """Build a cluster near the similarity threshold, a chain with dissimilar ends, and short texts sharing a passage."""
    cluster = [
        apply_random_edits(random_text(1, 150), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    chain = [
        " ".join(random_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    shared_prefix_texts = [
        f"{random_text(3, 60)} {random_text(100 + seed, seed)}" for seed in range(5, 25)
    ]
    texts = cluster + chain + shared_prefix_texts + cluster[:5]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    rows = near_duplicate_rows() + edge_case_rows()
    assert sort_rows(jaccard_join(documents(spark, rows)).members()) == sort_rows(
        brute_force_components(rows)
    )


def test_small_vocabulary_with_ties_at_threshold(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(0, 9))),
        )
        for doc_id in range(300)
    ]
    result = jaccard_join(documents(spark, rows), shingle_words=1, threshold=0.5)
    assert sort_rows(result.members()) == sort_rows(
        brute_force_components(rows, 1, 0.5)
    )
    shingles = {
        doc_id: shingle_set(text, 1)
        for text, doc_id in {
            text: doc_id for doc_id, text in reversed(rows) if text
        }.items()
    }
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a in shingles
        for b in shingles
        if a < b
    }
    edges = [
        (min(a, b), max(a, b), similarity)
        for a, b, similarity in result.links().collect()
    ]
    assert sorted(edges) == sorted(
        (*pair, score) for pair, score in scores.items() if score >= 0.5
    )


def test_connects_large_cluster_without_materializing_all_pairs(spark):
    rows = [
        (seed, apply_random_edits(random_text(1, 200), seed, 2)) for seed in range(3000)
    ]
    result = jaccard_join(documents(spark, rows))
    assert sort_rows(
        result.members().select("component_id", "component_size").distinct()
    ) == [(0, 3000)]
    assert result.connecting.count() < 5 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (7, random_text(1, 100)),
        (3, apply_random_edits(random_text(1, 100), 1, 1)),
        (5, random_text(1, 100)),
    ] + edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, membership in zip(rows, brute_force_components(rows))
        if membership[2] == row[0]
    }
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).members().collect() == []


def test_connected_components_over_multiple_passes(spark):
    edges = [(i, i + 1) for i in range(300) if i % 100 != 99] + [
        (350, leaf) for leaf in range(300, 350)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=60
    ).collect()
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == set(map(frozenset, groups(351, edges)))
