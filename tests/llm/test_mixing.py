"""Tests for raking and mixture sampling, checked against the output distributions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import documents, sort_rows, edge_case_rows, random_text
from wayfold import settings
from wayfold.llm.mixing import (
    MISSING,
    OTHER_CATEGORY,
    balanced_mixture,
    calibrate_mixture,
    rake,
)
from wayfold.llm.topics import fit_topic_model
from wayfold.session import session_settings

EXTRA_COLUMNS = ", source string, lang string, subject string, n long"
DIMENSIONS = ("source", "lang", "subject")


def skewed_docs(spark):
    rng = random.Random(0)
    values = (
        ["hot"] * 6 + ["a", "b", "c", None],
        ["en"] * 3 + ["de"],
        ["x", "x", "y"],
        range(1, 20),
    )
    return documents(
        spark,
        [(i, str(i), *map(rng.choice, values)) for i in range(20_000)],
        EXTRA_COLUMNS,
    )


def fit(docs, **options):
    return calibrate_mixture(
        docs, {name: col(name) for name in DIMENSIONS}, col("n"), **options
    )


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    tokens = np.array([40.0, 10, 20, 30])
    margins = [
        (np.array([0, 0, 1, 1]), np.array([1.0, 3])),
        (np.array([0, 1, 0, 1]), np.array([1.0, 1])),
    ]
    a, b, c, d = tokens * rake(tokens, margins, size=1, max_rate=10)
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((25, 50, 6))


def test_sample_matches_target_shares(spark):
    targets = {
        "source": {"hot": 0.3, "a": 0.4, MISSING: 0.1, OTHER_CATEGORY: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "subject": {"x": 0.4, "y": 0.6},
    }
    docs = skewed_docs(spark)
    mixture = fit(docs, targets=targets, size=0.5, max_rate=4)
    sample_df = mixture.sample(docs)
    rows = sample_df.collect()
    assert sample_df.columns == docs.columns and max(Counter(rows).values()) == 4
    assert sort_rows(mixture.sample(docs.repartition(5))) == sort_rows(rows)
    for name, shares in targets.items():
        assert mixture.expected_shares(name) == pytest.approx(shares, abs=1e-6)
        for value in shares.keys() - {MISSING, OTHER_CATEGORY}:
            assert sum(row.n for row in rows if row[name] == value) == pytest.approx(
                100_000 * shares[value], rel=0.05
            )


def test_category_too_small_for_its_target_is_fully_sampled(spark):
    rates = fit(
        skewed_docs(spark), targets={"source": {"a": 9, "hot": 1, "absent": 5}}
    ).cells.groupby("source")["rate"]
    assert rates.min()["a"] == 1 and rates.max()[OTHER_CATEGORY] == 0


def test_small_sources_are_pooled_not_dropped(spark):
    cells = fit(skewed_docs(spark), max_values=2).cells
    assert cells["source"].nunique() == 3 and cells["rate"].min() > 0


@pytest.mark.parametrize(
    "limits", [{}, {settings.BROADCAST_BYTES: 0}], ids=["small", "large"]
)
def test_each_long_tail_source_meets_its_target(spark, limits):
    sizes = [1_000_000] * 300 + [250_000] * 1000
    docs = documents(
        spark,
        [(i, str(i), f"site{i}", "en", "x", n) for i, n in enumerate(sizes)],
        EXTRA_COLUMNS,
    )
    with session_settings(spark, limits):
        result = fit(docs).draw(docs).orderBy("row.doc_id").collect()
    assert [row.rate for row in result] == pytest.approx(
        [0.34375] * 300 + [0.6875] * 1000
    )


def test_large_and_small_cell_tables_produce_same_rates(spark):
    sizes = {
        "a": (900, 310),
        "b": (600, 190),
        None: (300, 100),
        "scarce": (3, 1),
        "wordless": (0, 0),
    }
    rows = [
        (0, "", source, lang, "x", n)
        for source, pair in sizes.items()
        for lang, n in zip(("en", "de"), pair)
    ]
    docs = documents(spark, [*rows, (0, "", "a", "en", "unwanted", 50)], EXTRA_COLUMNS)
    targets = {"subject": {"x": 1, "absent": 1}}
    small = fit(docs, targets=targets).cells
    with session_settings(spark, {settings.BROADCAST_BYTES: 0}):
        large = fit(docs, targets=targets).cells
    assert {0, 1} < set(small["rate"]) and large.drop(columns="rate").equals(
        small.drop(columns="rate")
    )
    assert list(large["rate"]) == pytest.approx(list(small["rate"]), abs=1e-9)


def test_topics_are_independent_of_language(spark):
    languages, subjects = (
        [random_text(seed, 15) for seed in seeds] for seeds in ((1, 2), (3, 4))
    )
    rows = [
        (
            n,
            f"{languages[n % 2] * 3} {subjects[n // 2 % 2]} {random_text(9 + n, 5)}",
            str(n % 2),
        )
        for n in range(80)
    ]
    docs = documents(spark, rows, ", lang string")
    result = docs.select(
        "doc_id", fit_topic_model(docs, topics=2).assign("text", "lang")
    ).collect()
    assert {(doc_id // 2 % 2, topic) for doc_id, topic in result} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(1, None), (2, "")], []],
    ids=["odd", "wordless", "none"],
)
def test_every_row_gets_a_sampling_rate(spark, rows):
    docs = documents(
        spark,
        [(*row, None, "en" if row[1] else None) for row in rows],
        ", source string, lang string",
    )
    result = balanced_mixture(docs).draw(docs).collect()
    assert sort_rows(record.row[:2] for record in result) == sort_rows(rows)
    assert all(
        0 <= record.rate <= 1 and record.tokens == len((record.row.text or "").split())
        for record in result
    )
    assert len({(record.row, record.copies) for record in result}) == len(set(rows))
