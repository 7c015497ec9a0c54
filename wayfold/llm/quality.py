"""Text quality classifier: an additive model over document-level text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wayfold.llm.additive import AdditiveModel, fit_additive_model
from wayfold.llm.arrays import Ragged, changes
from wayfold.llm.batches import make_text_udf
from wayfold.llm.corpus import sample_by_hash
from wayfold.llm.words import hash_words, shingles

THRESHOLD = 0.3

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "markup": b"<>{}[]|\\/=_",
    "symbols": b"#$%&*+@^~`",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def extract_text_features(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model's input features, keyed by name. All features are 0 for null or empty text."""
    texts = Ragged.from_bytes(column)
    words, word_lengths = hash_words(texts)
    vocabulary, word_counts = words.tally()
    trigrams = shingles(words, 3)
    n_words = np.maximum(words.sizes, 1)

    byte_counts = np.bincount(
        texts.spread(256 * np.arange(len(texts))) + texts.values,
        minlength=256 * len(texts),
    )
    class_ratios = (
        byte_counts.reshape(-1, 256)
        @ _BYTE_CLASS_MATRIX
        / np.maximum(texts.sizes, 1)[:, None]
    )
    return dict(zip(_BYTE_CLASSES, class_ratios.T)) | {
        "log_words": np.log1p(words.sizes),
        "word_length": words.reduce(word_lengths) / n_words,
        "short_words": words.reduce(word_lengths <= 3) / n_words,
        "long_words": words.reduce(word_lengths >= 15) / n_words,
        "distinct_words": vocabulary.sizes / n_words,
        "top_word": vocabulary.reduce(word_counts - 1, np.maximum) / n_words,
        "doubled_words": words.reduce(~changes(words.values) & (words.positions() > 0))
        / n_words,
        "repeated_triples": (trigrams.sizes - trigrams.tally()[0].sizes) / n_words,
    }


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts of any length from 0 to 1, based only on their content.

    Null text is scored as an empty string, and identical texts get the same score. The tables in ``model``
    can be inspected; feature indices follow the order of ``extract_text_features``.
    """

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that the text is high quality."""
        return make_text_udf(
            lambda texts: self.model.probabilities(_build_feature_matrix(texts)),
            "double",
        )(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``. Duplicate rows are preserved."""
        return docs.filter(self.score("text") >= threshold)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityClassifier:
    """Train a classifier on the documents that ``labels`` (``doc_id``, ``quality``) marks good (1) or bad (0).

    Uses at most ``max_examples`` examples, collecting their features rather than their text to the driver.
    Null labels and labels with no matching document are ignored. Duplicate labels count once, and
    conflicting labels are both kept. With no training data, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sampled = sample_by_hash(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    features = make_text_udf(
        lambda texts: list(_build_feature_matrix(texts)), "array<double>"
    )("text")
    examples = labelled_docs.select("doc_id", "quality", features.alias("features"))
    examples = (
        examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    feature_matrix = np.array(list(Ragged.from_lists(examples["features"])))
    return QualityClassifier(
        fit_additive_model(feature_matrix, examples["quality"].to_numpy())
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))
