"""Tests for maximal repeat detection and removal, checked against brute-force substring enumeration."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    random_text,
)
from wayfold.llm.repeats import RepeatIndex
from wayfold.llm.suffixes import DIVERSE, common_prefix, left_diverse_intervals


def without_repeats(rows, min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + min_bytes))
        bounds = [0, *itertools.chain(*spans), len(text)]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    return result


def maximal_repeats(rows, min_bytes: int) -> set[tuple]:
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        padded = [f"start {doc_id}", *text, f"end {doc_id}"]
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if end - start >= min_bytes:
                occurrences[text[start:end]].append(
                    ((doc_id, start), padded[start], padded[end + 1])
                )
    candidates = (
        (len(substring), *map(frozenset, zip(*entries)))
        for substring, entries in occurrences.items()
    )
    return {
        (length, positions)
        for length, positions, before, after in candidates
        if len(before) > 1 and len(after) > 1
    }


def collect_deduplicated_rows(index: RepeatIndex) -> list[tuple]:
    rows = index.without_repeats().collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in rows
    )


def collect_repeat_groups(index: RepeatIndex) -> list[tuple]:
    groups = defaultdict(list)
    for repeat_id, length, is_maximal, *position in index.groups().collect():
        groups[repeat_id, length, is_maximal].append(tuple(position))
    return [
        (length, frozenset(positions), is_maximal)
        for (_, length, is_maximal), positions in groups.items()
    ]


def two_letter_rows() -> list[tuple[int, str]]:
    rng = random.Random(2)
    blocks = ["".join(rng.choices("ab", k=rng.randint(3, 30))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 6))) for _ in range(40)]
    return list(enumerate([*texts, *texts[:3], "a" * 70, "abb" * 25]))


def test_left_diverse_intervals_match_known_values():
    text = b"xabcyabcwabcyz"
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    lcp_array = [
        common_prefix(text[a:], text[b:])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    intervals = left_diverse_intervals(
        lcp_array, [text[i - 1] if i else DIVERSE for i in suffix_array]
    )
    repeats = {
        text[suffix_array[start] :][:length]: sorted(suffix_array[start:end])
        for length, start, end in intervals
        if length
    }
    assert repeats == {b"abc": [1, 5, 9], b"abcy": [1, 9]}


@pytest.mark.parametrize("min_bytes", [5, 26])
def test_groups_match_maximal_repeats_with_all_occurrences(spark, min_bytes):
    rows = two_letter_rows()
    index = RepeatIndex(documents(spark, rows), min_bytes)
    assert Counter(collect_repeat_groups(index)) == Counter(
        (*repeat, True) for repeat in maximal_repeats(rows, min_bytes)
    )
    assert collect_deduplicated_rows(index) == sort_rows(
        without_repeats(rows, min_bytes)
    )


def test_skewed_anchors_do_not_miss_repeated_bytes_or_occurrences(spark, as_if_large):
    rows = two_letter_rows()
    index = RepeatIndex(documents(spark, rows), 26, group_kib=6)
    assert collect_deduplicated_rows(index) == sort_rows(without_repeats(rows, 26))
    groups = collect_repeat_groups(index)
    assert {is_maximal for *_, is_maximal in groups} == {True, False}
    for length, positions, _ in groups:
        doc_id, start = min(positions)
        substring = rows[doc_id][1][start : start + length]
        assert positions == {
            (row_id, i)
            for row_id, text in rows
            for i in range(len(text))
            if text.startswith(substring, i)
        }


def test_deduplicates_prose_with_edge_case_rows(spark):
    boundary_text = random_text(5, 60, "abcdefgh")
    texts = [
        apply_random_edits(random_text(1, 300), seed, seed % 9) for seed in range(40)
    ]
    texts += [
        f"1{boundary_text[:199]}2",
        f"3{boundary_text[:199]}4",
        f"5{boundary_text[-200:]}6",
        f"7{boundary_text[-200:]}8",
    ]
    texts += [
        f"é{random_text(6, 50)}ä",
        f"©{random_text(6, 50)}ö",
        "z" * 200,
        "y" * 201,
        "spam " * 900,
        "q" * 300_000,
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    assert collect_deduplicated_rows(RepeatIndex(documents(spark, rows))) == sort_rows(
        without_repeats(rows, 200)
    )


def test_no_documents(spark):
    index = RepeatIndex(documents(spark, []))
    assert index.without_repeats().collect() == index.groups().collect() == []
