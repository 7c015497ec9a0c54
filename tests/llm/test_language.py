"""Test language identification on synthetic languages with different alphabets."""

import numpy as np
import pytest

from tests.llm.samples import documents, sort_rows, random_text
from wayfold.llm.arrays import Ragged
from wayfold.llm.language import fit_language_model, infer_mixtures

ALPHABETS = {
    "north": "aaeikkllmnstuuä",
    "south": "aabcdeeilnoorsñ",
    "east": "абвгдеиклмнорст",
}


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (i, random_text(i, 300, alphabet), lang)
        for i in range(10)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        rows[0],
        (50, None, "north"),
        (51, "", "empty"),
        (52, random_text(1, 50), None),
    ]
    model = fit_language_model(documents(spark, rows, ", lang string"))
    assert model.languages == ("east", "north", "south")

    def predict(*texts: str | None) -> list:
        predictions_df = documents(spark, list(enumerate(texts))).select(
            "doc_id", model.identify("text")
        )
        return [prediction for _, prediction in sorted(predictions_df.collect())]

    return predict


def test_identifies_held_out_monolingual_texts(identify):
    cases = [
        (lang, random_text(100 + size, size, alphabet))
        for size in (4, 40, 40_000)
        for lang, alphabet in ALPHABETS.items()
    ]
    for (lang, _), prediction in zip(
        cases, identify(*(text.upper() for _, text in cases))
    ):
        assert (prediction.lang, prediction.shares) == (
            lang,
            {lang: 1.0},
        ) and prediction.score > 0.9


def test_estimates_language_proportions_in_mixed_text(identify):
    [prediction] = identify(
        random_text(100, 3000, ALPHABETS["north"])
        + " "
        + random_text(101, 7000, ALPHABETS["south"])
    )
    assert prediction.lang == "south" and prediction.score == pytest.approx(
        0.7, abs=0.02
    )
    assert prediction.shares == pytest.approx({"north": 0.3, "south": 0.7}, abs=0.02)


def test_only_texts_without_letters_are_undetermined(identify):
    *non_alphabetic, unseen_script = identify(None, "", " 12 ?! ", "€ \U0001f600", "日")
    assert all(tuple(prediction) == ("und", 0.0, {}) for prediction in non_alphabetic)
    assert unseen_script.lang in ALPHABETS and 0 < unseen_script.score < 0.9


def test_penalty_controls_language_selection_and_ties_resolve_to_first():
    chunk_scores = Ragged(
        np.array([[0.0, -30]] * 3 + [[-10, 0], [0, 0]]), np.array([0, 4, 5])
    )
    assert infer_mixtures(chunk_scores, penalty=20)[0].tolist() == [[1, 0], [1, 0]]
    shares, confidence = infer_mixtures(chunk_scores, penalty=2)
    assert shares[0] == pytest.approx([0.75, 0.25], abs=1e-3) and confidence[1] == 0.5


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], ", lang string")
    lang_col = fit_language_model(empty_df).identify("text")["lang"]
    assert sort_rows(empty_df.select(lang_col)) == []
    assert sort_rows(documents(spark, [(1, "words")]).select(lang_col)) == [("und",)]
