"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
import random
import re

from tests.llm.samples import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    random_text,
)
from wayfold.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_benchmark_passages,
)

BENCHMARK_ITEMS = [
    (1, random_text(1, 30)),
    (1, random_text(1, 30)),
    (10, random_text(1, 14)),
    (2, "Just, three WORDS"),
    (3, "one"),
    (4, random_text(4, 7)),
    (5, None),
    (6, "?!"),
    (7, "la " * 12),
    (None, random_text(901, 12)),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_contamination(
    rows, items, window_words=10, shingle_words=5, containment=1.0
) -> list[tuple]:
    windows = [
        (item_id, words[i : i + window_words])
        for item_id, text in items
        if (words := tokenize(text))
        for i in range(max(len(words) - window_words + 1, 1))
    ]
    result = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            width = min(shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + i : start + i + width] == window[i : i + width]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_rows(result)


def collect_contamination_report(spark, rows, items, **match_options) -> list[tuple]:
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    report = (
        find_benchmark_passages(documents(spark, rows), benchmark_df, **match_options)
        .report()
        .collect()
    )
    return sort_rows(
        (doc_id, num_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, num_words, spans, item_ids in report
    )


def make_corpus() -> list[tuple]:
    texts = [
        f"{random_text(20 + seed, seed)} {apply_random_edits(random_text(1, 30), seed, seed % 4)}"
        for seed in range(12)
    ]
    texts += [
        random_text(1, 9),
        random_text(1, 10).replace(" ", " -- "),
        "just three",
        "so: JUST three words.",
        random_text(4, 7),
    ]
    return (
        list(enumerate([*texts, "la " * 9, "la " * 25, random_text(4, 6)]))
        + edge_case_rows()
    )


def test_exact_windows_match_brute_force(spark):
    assert collect_contamination_report(
        spark, make_corpus(), BENCHMARK_ITEMS
    ) == brute_force_contamination(make_corpus(), BENCHMARK_ITEMS)


def test_partial_containment_with_small_vocabulary(spark, as_if_large):
    rng = random.Random(3)
    rows, items = (
        [(i, " ".join(rng.choices("abc", k=rng.randint(0, 14)))) for i in range(n)]
        for n in (60, 12)
    )
    match_options = {"window_words": 7, "shingle_words": 2, "containment": 0.6}
    assert collect_contamination_report(
        spark, rows, items, **match_options
    ) == brute_force_contamination(rows, items, **match_options)


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, make_corpus())
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    expected = [
        row
        for row in make_corpus()
        if not brute_force_contamination([row], BENCHMARK_ITEMS)[0][2]
    ]
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_tables(spark):
    assert collect_contamination_report(spark, [], BENCHMARK_ITEMS) == []
    assert collect_contamination_report(spark, [(1, "two words")], []) == [
        (1, 2, [], [])
    ]
