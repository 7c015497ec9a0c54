"""Topic modelling for an unlabelled corpus, using spherical k-means over hashed bag-of-words vectors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from wayfold.llm.arrays import Ragged
from wayfold.llm.batches import map_batches, make_text_udf
from wayfold.llm.words import hash_words
from wayfold.scratch import materialize_to_parquet

_DIMENSIONS = 128
_LANGUAGE_SLOTS = 1024
_MIN_WORD_BYTES = 5


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids (``centres``), relative to ``language_means`` so that clusters don't just reflect language."""

    language_means: np.ndarray
    centres: np.ndarray

    def assign(self, text: Column | str, lang: Column | str) -> Column:
        """Return the nearest topic's index, the lowest on a tie. Null text is empty; null ``lang`` is its own language."""
        nearest_topic_udf = make_text_udf(
            lambda texts, slots: self._nearest(_sketch_texts(texts), slots.to_numpy())[
                0
            ],
            "long",
        )
        return nearest_topic_udf(text, _slot(lang))

    def _nearest(
        self, sketches: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centred = sketches - self.language_means[slots]
        return (centred @ self.centres.T).argmax(axis=1), centred


def fit_topic_model(
    docs: DataFrame, topics: int = 8, iterations: int = 4, seed: int = 0
) -> TopicModel:
    """Cluster all documents by ``text``, controlling for ``lang``. The texts are scanned only once."""
    sketch = make_text_udf(
        lambda texts: [row.tobytes() for row in _sketch_texts(texts)], "binary"
    )("text")
    sketches = materialize_to_parquet(
        docs.select(sketch.alias("sketch"), _slot("lang").alias("slot")), "sketches"
    )
    language_means = _group_means(
        sketches,
        lambda vectors, slots: (slots, vectors),
        np.zeros((_LANGUAGE_SLOTS, _DIMENSIONS)),
    )
    centres = np.random.default_rng(seed).normal(size=(topics, _DIMENSIONS))
    for _ in range(iterations):
        centres = _group_means(
            sketches,
            TopicModel(language_means, _l2_normalize(centres))._nearest,
            centres,
        )
    return TopicModel(language_means, _l2_normalize(centres))


def _slot(lang: Column | str) -> Column:
    return pmod(xxhash64(lang), lit(_LANGUAGE_SLOTS))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sketch_texts(texts: pa.Array) -> np.ndarray:
    """Feature-hash each text into an int8 vector scaled to an L2 norm of 127, ignoring short words."""
    word_hashes, lengths = hash_words(Ragged.from_bytes(texts))
    word_hashes = word_hashes.keep(lengths >= _MIN_WORD_BYTES)
    flat_indices = word_hashes.owners() * _DIMENSIONS + (
        word_hashes.values % _DIMENSIONS
    ).astype(np.int64)
    sums = np.bincount(
        flat_indices,
        np.sign(word_hashes.values.view(np.int64)),
        len(word_hashes) * _DIMENSIONS,
    )
    return np.round(127 * _l2_normalize(sums.reshape(-1, _DIMENSIONS))).astype(np.int8)


def _group_means(sketches: DataFrame, place, fallback: np.ndarray) -> np.ndarray:
    """Average the vectors that the ``place`` callback assigns to each group, using ``fallback`` for empty groups."""
    partial_sums = map_batches(
        sketches,
        partial(_group_sums, place),
        "group long, axis long, total long, rows long",
        10_000,
    )
    means = fallback.copy()
    for group, axis, mean in (
        partial_sums.groupBy("group", "axis")
        .agg(F.sum("total") / F.sum("rows"))
        .collect()
    ):
        means[group, axis] = mean
    return means


def _group_sums(place, batch: pa.RecordBatch) -> dict:
    """Sum each group's vectors as integers, so the result doesn't depend on partitioning."""
    sketches = Ragged.from_bytes(batch["sketch"], np.int8).values.reshape(
        -1, _DIMENSIONS
    )
    groups, vectors = place(sketches, batch["slot"].to_numpy())
    unique_groups, counts = np.unique(groups, return_counts=True)
    totals = [
        np.round(vectors[groups == group]).astype(np.int64).sum(axis=0)
        for group in unique_groups
    ]
    return {
        "group": np.repeat(unique_groups, _DIMENSIONS),
        "axis": np.tile(np.arange(_DIMENSIONS), len(unique_groups)),
        "total": np.concatenate(totals),
        "rows": np.repeat(counts, _DIMENSIONS),
    }
