"""Tests for near-duplicate passage removal, checked against a brute-force pairwise comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import documents, apply_random_edits, edge_case_rows, random_text
from wayfold.llm.arrays import Ragged, cartesian_subtrees
from wayfold.llm.passages import PassageRule, remove_repeated_passages
from wayfold.llm.queries import near_duplicate_passages


def repeated_starts(rows, rule: PassageRule) -> dict[int, set[int]]:
    """Return, per document, the start offsets of passages that match a passage in an earlier document."""
    postings = defaultdict(set)
    bags = {}
    starts_by_doc = defaultdict(set)
    for doc_id, text in sorted(rows):
        words = text.split()
        shingles = list(zip(*(words[i:] for i in range(rule.shingle_words))))
        for start in range(len(shingles) - rule.width + 1):
            bag = bags[doc_id, start] = Counter(shingles[start : start + rule.width])
            candidates = (
                bags[key]
                for key in set().union(*map(postings.__getitem__, bag))
                if key[0] < doc_id
            )
            if any(
                (bag & other).total() >= rule.threshold * (bag | other).total()
                for other in candidates
            ):
                starts_by_doc[doc_id].add(start)
            for shingle in bag:
                postings[shingle].add((doc_id, start))
    return starts_by_doc


def repeated_words(texts: list[str], rule: PassageRule) -> dict[int, set[int]]:
    """Return, per text, the word offsets from the first to last shared shingle of each match with an earlier text."""
    postings = defaultdict(set)
    bags = {}
    offsets_by_doc = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        shingles = list(
            map(" ".join, zip(*(words[i:] for i in range(rule.shingle_words))))
        )
        for start in range(len(shingles) - rule.width + 1):
            bag = bags[doc_id, start] = Counter(shingles[start : start + rule.width])
            for candidate in set().union(*map(postings.__getitem__, bag)):
                overlap = (
                    (bag & bags[candidate]).total() if candidate[0] < doc_id else 0
                )
                if overlap >= rule.threshold * (2 * rule.width - overlap):
                    shared_offsets = [
                        i
                        for i in range(start, start + rule.width)
                        if shingles[i] in bags[candidate]
                    ]
                    offsets_by_doc[doc_id].update(
                        range(
                            shared_offsets[0], shared_offsets[-1] + rule.shingle_words
                        )
                    )
            for shingle in bag:
                postings[shingle].add((doc_id, start))
    return offsets_by_doc


@pytest.mark.parametrize("min_width", [1, 6])
def test_cartesian_subtrees_match_recursive_reference(min_width):
    values = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64) << 32
    offsets = [0, 0, 3, 90, 91, 200]

    def build_subtrees(start: int, end: int) -> list[tuple]:
        if end - start < min_width:
            return []
        root = start + int(values[start:end].argmin())
        return [
            *build_subtrees(start, root),
            (root, start, end),
            *build_subtrees(root + 1, end),
        ]

    expected = [
        node
        for start, end in zip(offsets, offsets[1:])
        for node in build_subtrees(start, end)
    ]
    assert (
        list(zip(*cartesian_subtrees(Ragged(values, np.array(offsets)), min_width)))
        == expected
    )


@pytest.mark.parametrize(
    "rule",
    [PassageRule(), PassageRule(words=24, shingle_words=2, hashes=1, collisions=2)],
)
def test_removes_only_duplicate_passages_and_leaves_none_intact(spark, rule):
    texts = [
        f"{random_text(10 + n, 20)} {apply_random_edits(random_text(1, 130), n, n)} {random_text(30 + n, 9)}"
        for n in (5, 0, 1, 3, 8)
    ]
    texts += [
        random_text(2, 30),
        random_text(3, 30),
        f"{random_text(2, 30)} {random_text(3, 30)} a",
        f"b {random_text(2, 30)} {random_text(3, 30)}",
    ]
    texts += [
        random_text(4, 620),
        apply_random_edits(random_text(4, 620), 1, 6),
        "la " * 70,
        "oh " + "la " * 60,
        random_text(5, 200),
    ]
    rows = list(enumerate(texts))
    expected = repeated_starts(rows, rule)
    assert len(expected) >= 6
    for row in remove_repeated_passages(documents(spark, rows), rule).collect():
        removed = {i for span in row.removed for i in range(span.start, span.end)}
        passages = [
            set(range(start, start + rule.words)) for start in expected[row.doc_id]
        ]
        assert removed <= set().union(*passages)
        assert all(passage & removed for passage in passages)
        assert row.text.split() == [
            word for i, word in enumerate(texts[row.doc_id].split()) if i not in removed
        ]


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    rows = [(i, f"own{i} start{i}\n{random_text(1, 51)}\nend{i}") for i in range(2000)]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert result[0].is_source and result.pop(0).text == rows[0][1]
    assert all(
        row.text == f"own{i} start{i}\nend{i}" and row.removed == [(2, 53, 0)]
        for i, row in result.items()
    )


def test_removes_entire_duplicate_when_its_source_mostly_quotes_an_earlier_document(
    spark,
):
    quoted = random_text(1, 90)
    affixes = [random_text(10 + n_words, n_words) for n_words in (1, 3, 8, 20)]
    sources = [f"{affix} {quoted} {affix}" for affix in affixes]
    duplicates = [f"before{i} {source} after{i}" for i, source in enumerate(sources)]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate([quoted, *sources, *duplicates])))
    )
    expected = [
        quoted,
        *(f"{affix} {affix}" for affix in affixes),
        *(f"before{i} after{i}" for i in range(len(affixes))),
    ]
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("rule", [PassageRule(), PassageRule(collisions=8)])
def test_removes_boundary_words_of_near_duplicates(spark, rule):
    texts = []
    for seed in range(0, 18, 3):
        quoted, inner, outer = (
            random_text(seed, 70),
            random_text(seed + 1, 3),
            random_text(seed + 2, 7),
        )
        texts += [
            quoted,
            *(
                f"{outer} {word} {inner} {quoted} {inner} {word} {outer}"
                for word in ("one", "other")
            ),
        ]
    texts += [apply_random_edits(random_text(50, 340), seed, 6) for seed in range(5)]
    expected = repeated_words(texts, rule)
    result = (
        remove_repeated_passages(documents(spark, list(enumerate(texts))), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result[2:18:3]] == [""] * 6
    for row in result:
        assert expected[row.doc_id] <= {
            i for span in row.removed for i in range(span.start, span.end)
        }


def test_class_includes_all_connected_documents_and_exact_duplicates(spark, tmp_path):
    p, q, r, s = (random_text(seed, 60) for seed in range(4))
    texts = [
        p,
        q,
        f"{p} {q}",
        r,
        f"{r} {s}",
        f"{r} {s}",
        f"{s} end",
        random_text(8, 60),
        random_text(8, 60),
        "short",
        "short",
    ]
    documents(spark, list(enumerate(texts, 1))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = near_duplicate_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.class_id for row in result] == [1, 1, 1, 4, 4, 4, 4, 8, 8, 10, 11]


def test_edge_case_rows(spark, as_if_large):
    rows = [*edge_case_rows(), (9100, random_text(902, 60))]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    removed_spans = {
        row.doc_id: row.removed
        for row in result
        if row.removed and row.doc_id is not None
    }
    assert removed_spans == {9008: [(30_000, 30_080, 9007)], 9100: [(0, 60, 9007)]}
    assert len(result) == len(rows)
    assert all((row.doc_id, row.text) in rows for row in result if not row.removed)
    assert {row.doc_id for row in result if row.is_source} == {9007}


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
