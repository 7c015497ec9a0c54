"""Tests for PII detection and redaction.

Patterns are checked against a naive regex search, and the tagger against exhaustive search and held-out spans.
All addresses, numbers and credentials here are synthetic test data.
"""

import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.samples import documents, sort_rows, edge_case_rows, random_text
from wayfold.llm.arrays import Ragged
from wayfold.llm.pii import fit_pii_finder
from wayfold.llm.pii_examples import generate_synthetic_examples
from wayfold.llm.pii_patterns import find_pattern_spans
from wayfold.llm.tagger import Weights, best_path, initial_weights, loss_and_gradient


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


@pytest.fixture(scope="module")
def finder(spark):
    return fit_pii_finder(
        documents(
            spark, [(i, random_text(i, 200)) for i in range(40)] + edge_case_rows()
        )
    )


def test_patterns_match_naive_regex_search():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@..._-+ (1é",
        "a",
        "b.c",
        "1.",
        "1.",
        "007.",
        "256",
        "+49",
        "4111",
        "4111111111111111",
        "555-0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        assert find_pattern_spans(text) == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_DETECTORS)


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6
        )
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(param.astype(float) for param in initial_weights(3, 4, 2, rng)))
    windows = rng.integers(0, 128, (9, 5))
    tags = rng.integers(0, 3, (9, 5))
    loss, gradient = loss_and_gradient(weights, windows, tags)
    for name, param in weights._asdict().items():
        delta = 1e-7 * rng.normal(size=param.shape)
        perturbed_loss, _ = loss_and_gradient(
            weights._replace(**{name: param + delta}), windows, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-3
        )


def test_best_path_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(40):
        scores, transitions = rng.normal([3, 0, 0], 3, (12, 3)), rng.normal(
            np.eye(3), 1
        )
        sequences = Ragged(scores, np.array([0, 6, 6, 7, 12]))
        for emissions, actual in zip(
            sequences, sequences.holding(best_path(sequences, transitions))
        ):
            paths = itertools.product(range(3), repeat=len(emissions))
            expected = max(
                paths,
                key=lambda path: emissions[range(len(emissions)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum(),
            )
            assert tuple(actual) == expected


def test_precision_and_recall_on_held_out_spans(finder):
    examples = generate_synthetic_examples([random_text(500, 3000)], 400, seed=9)
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (i, span)
        for i, spans in enumerate(finder.tagger.spans([t for t, _ in examples]))
        for span in spans
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_detects_full_span_across_window_boundaries(finder):
    texts = [
        f"{random_text(7, 200)[:size]} (212) 555-0147 {random_text(8, 70)}"
        for size in range(300, 700)
    ]
    assert finder.find(texts) == [
        [("phone", size + 1, size + 15, True)] for size in range(300, 700)
    ]


def test_redaction_with_edge_case_rows(spark, finder):
    long_text = random_text(3, 40_000)
    redactions = {
        "write to ada [at] example [dot] org or bob@example.org.": "write to [EMAIL] or [EMAIL].",
        "both 10.0.0.1@example.org here": "both [EMAIL] here",
        "pay 3782 822463 10005 now, not 4111111111111112 in 2024": "pay [CARD] now, not 4111111111111112 in 2024",
        f"{long_text} +1 (212) 555-0147": f"{long_text} [PHONE]",
    }
    rows = list(enumerate(redactions)) + edge_case_rows()
    redacted_df = documents(spark, rows).select("doc_id", finder.redact("text"))
    assert sort_rows(redacted_df) == sort_rows(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )


def test_span_offsets_are_in_code_points(spark, finder):
    spans_df = documents(spark, [(1, "é\U0001f600 a@example.org"), (2, None)]).select(
        "doc_id", finder.spans("text")
    )
    assert sort_rows(spans_df) == [(1, [("email", 3, 16, False)]), (2, [])]


def test_no_documents(spark):
    empty_df = documents(spark, [])
    assert (
        empty_df.select(fit_pii_finder(empty_df, steps=2).spans("text")).collect() == []
    )
