"""Tests for the additive model on known functions and the quality classifier on synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, sort_rows, edge_case_rows, random_text
from wayfold.llm.additive import fit_additive_model
from wayfold.llm.quality import fit_quality_classifier, extract_text_features


def labelled_rows() -> list[tuple[int, str, int]]:
    transforms = (
        str,
        lambda text: text.upper().replace(" ", "!! "),
        str,
        lambda text: text[:9] * 40,
    )
    return [
        (i, transforms[i % 4](random_text(i, 20 + i % 50)), 1 - i % 2)
        for i in range(300)
    ]


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline, pairwise)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95
    assert pairwise.terms[-1].features == (1, 3)


def test_text_features_match_known_values():
    features = extract_text_features(pa.array(["Go go GO, now!", None, "", "now!"]))
    assert features["upper_case"][0] == 3 / 14 and features[
        "doubled_words"
    ].tolist() == [1 / 4, 0, 0, 0]
    assert (
        features["distinct_words"][0] == 3 / 4 and features["word_length"][0] == 11 / 4
    )
    assert all(values[1] == values[2] == 0 for values in features.values())


def test_classifies_held_out_texts_and_edge_case_rows(spark):
    rows = labelled_rows()
    trailing_spam_row = (400, random_text(1, 3000) + " spam" * 30_000)
    texts = [row[:2] for row in rows] + edge_case_rows() + [trailing_spam_row]
    labels = [(doc_id, label) for doc_id, _, label in rows[:200]] + [
        (0, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (777, 0),
    ]
    docs = documents(spark, texts)
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = sort_rows(docs.select("doc_id", classifier.score("text")))
    scores = dict(scored)
    assert all((scores[doc_id] >= 0.3) == label for doc_id, _, label in rows[200:])
    assert (
        scores[400] < 0.3
        and scores[9001] == scores[9003]
        and all(0 <= score <= 1 for _, score in scored)
    )
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id, score in scored if score >= 0.3
    )


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_are_neutral_without_training_labels(spark, rows):
    docs = documents(spark, rows)
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert sort_rows(docs.select(classifier.score("text"))) == [(0.5,)] * len(rows)
