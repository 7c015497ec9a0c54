"""Language identification for texts that may mix languages.

A text is split into short chunks, each assumed to be monolingual, and byte n-gram models give the
likelihood of every chunk in every language. Expectation-maximisation estimates the mixture weights.
Languages are added greedily for as long as each improves the likelihood by more than a penalty
(after Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents",
TACL 2014).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wayfold.llm.arrays import Ragged
from wayfold.llm.batches import slice_by_bytes, make_text_udf

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_CHUNK_BYTES = 64
_EM_STEPS = 25
_SMOOTHING = 0.01
_RESULT_SCHEMA = "struct<lang: string, score: double, shares: map<string, double>>"
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-likelihood of each n-gram bucket (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def identify(self, text: Column | str, penalty: float = 12.0) -> Column:
        """Return a struct of the text's language proportions (``shares``), its dominant ``lang``, and a ``score``.

        The score is the dominant share times the posterior of the selected set against any other single language.
        An additional language must improve the log-likelihood by ``penalty`` plus half the log of the number
        of chunks. Texts are never truncated, and ties go to the first language by name.

        A text that is null or has no letters is ``und`` with score 0 and no shares, as is every text if
        the model has no languages.
        """
        return make_text_udf(
            lambda texts: self._identify(texts, penalty), _RESULT_SCHEMA
        )(text)

    def _identify(self, texts: pa.Array, penalty: float) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        rows_with_letters = pc.indices_nonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            weights, posteriors = infer_mixtures(
                self._stretch_scores(texts.take(rows_with_letters)), penalty
            )
            for row, row_weights, posterior in zip(
                rows_with_letters.to_pylist(), weights.tolist(), posteriors.tolist()
            ):
                detected = [
                    (language, weight)
                    for language, weight in zip(self.languages, row_weights)
                    if weight > 0
                ]
                results[row] = (
                    self.languages[row_weights.index(max(row_weights))],
                    min(max(row_weights) * posterior, 1.0),
                    detected,
                )
        return results

    def _stretch_scores(self, texts: pa.Array) -> Ragged:
        """Split each text into evenly sized chunks and return a row of log-likelihoods per chunk."""
        ngrams = _extract_ngrams(texts)
        scores = sum(
            self.log_likelihoods.take(buckets, axis=0)
            for buckets in _ngram_buckets(ngrams.values)
        )
        n_chunks = -(-ngrams.sizes // _CHUNK_BYTES)
        chunks = Ragged.ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = (
            chunks.values * chunks.spread(ngrams.sizes) // chunks.spread(n_chunks)
        )
        totals = np.add.reduceat(
            scores, chunks.spread(ngrams.offsets[:-1]) + chunk_offsets, axis=0
        )
        # Divide by the number of n-grams covering each byte, so its evidence counts only once.
        return chunks.holding(totals.astype(float) / sum(_NGRAM_ORDERS))


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from the n-gram counts of every ``text`` labelled with a ``lang``. Rows are not deduplicated.

    Rows with a null language or without letters are ignored. The model takes half a megabyte per
    language regardless of corpus size. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = table["lang"].unique().sort()
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
    counts[
        table["bucket"].to_numpy(), pc.index_in(table["lang"], languages).to_numpy()
    ] = table["count"].to_numpy()
    probabilities = counts / counts.sum(axis=0)
    # Smooth towards a shared background distribution, so an n-gram unseen in training favours no language.
    background = (probabilities.sum(axis=1, keepdims=True) + 1 / len(counts)) / (
        len(languages) + 1
    )
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING * background
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def infer_mixtures(chunks: Ragged, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Infer each text's mixture weights and the posterior of its language set from per-chunk log-likelihoods."""
    scores = np.maximum(chunks.values - chunks.values.max(axis=1, keepdims=True), -500)
    likelihoods = chunks.holding(np.exp(scores))
    monolingual_loglik = chunks.reduce(scores)
    one_hot = np.eye(scores.shape[1])
    weights = one_hot[monolingual_loglik.argmax(axis=1)]
    loglik = monolingual_loglik.max(axis=1)
    language_penalty = penalty + np.log(chunks.sizes) / 2

    active = np.arange(len(chunks))
    for _ in range(len(one_hot) - 1):
        mixture_scores = np.log(
            (likelihoods.values * chunks.spread(weights)).sum(axis=1, keepdims=True)
        )
        potential_gain = np.where(
            weights > 0, 0, chunks.reduce(np.maximum(scores - mixture_scores, 0))
        )
        active = active[potential_gain[active].max(axis=1) > language_penalty[active]]
        if not len(active):
            break
        chunk_indices = Ragged.ranges(chunks.offsets[active], chunks.sizes[active])
        initial_weights = (
            weights[active] + one_hot[potential_gain[active].argmax(axis=1)]
        ) / 2
        trial_weights, trial_loglik = _run_em(
            chunk_indices.holding(likelihoods.values[chunk_indices.values]),
            initial_weights,
        )
        improved = trial_loglik - loglik[active] > language_penalty[active]
        active = active[improved]
        weights[active], loglik[active] = (
            trial_weights[improved],
            trial_loglik[improved],
        )

    penalised_loglik = loglik - language_penalty * ((weights > 0).sum(axis=1) - 1)
    alternative_odds = np.exp(monolingual_loglik - penalised_loglik[:, None]) * (
        1 - one_hot[weights.argmax(axis=1)]
    )
    return weights, 1 / (1 + alternative_odds.sum(axis=1))


def _run_em(likelihoods: Ragged, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation over languages with a nonzero initial weight. Return weights and log-likelihoods."""
    for _ in range(_EM_STEPS):
        joint = likelihoods.values * likelihoods.spread(weights)
        weights = (
            likelihoods.reduce(joint / joint.sum(axis=1, keepdims=True))
            / likelihoods.sizes[:, None]
        )
    return weights, likelihoods.reduce(
        np.log((likelihoods.values * likelihoods.spread(weights)).sum(axis=1))
    )


def _extract_ngrams(texts: pa.Array) -> Ragged:
    """Extract the byte 4-gram at each position, after lower-casing and replacing ASCII non-letters with spaces."""
    padded = Ragged.from_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "   ")
    )
    data = np.append(_LETTER_OR_SPACE.take(padded.values), np.full(3, 32, np.uint8))
    ngrams = padded.holding(
        np.ndarray(len(padded.values), "<u4", data, strides=1).copy()
    )
    return ngrams.keep((data[:-3] != 32) | (data[1:-2] != 32))


def _ngram_buckets(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    for order in _NGRAM_ORDERS:
        yield (ngrams & np.uint32(256**order - 1)) * np.uint32(
            0x9E3779B1
        ) >> 32 - _BUCKET_BITS


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for part in slice_by_bytes(texts):
                counts += np.bincount(
                    np.concatenate(
                        list(_ngram_buckets(_extract_ngrams(texts[part]).values))
                    ),
                    minlength=len(counts),
                )
            seen_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "count": counts[seen_buckets],
                }
            )
