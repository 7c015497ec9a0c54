"""Detect and redact PII using a trained tagger on top of a regex baseline."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from wayfold.llm.batches import make_text_udf
from wayfold.llm.corpus import sample_by_hash
from wayfold.llm.pii_examples import generate_synthetic_examples
from wayfold.llm.pii_patterns import (
    extract_digits,
    is_ipv4,
    passes_luhn,
    find_pattern_spans,
)
from wayfold.llm.tagger import Span, Tagger, train_tagger

# For each kind of PII, the minimal validation that a predicted span must pass to be accepted.
_VALIDATORS = {
    "email": lambda value: bool(re.search(r"\w ?(@|[(\[]at[)\]]) ?\w", value)),
    "ip": lambda value: is_ipv4(value)
    or bool(re.fullmatch(r"([0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}", value)),
    "card": lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "secret": lambda value: bool(
        re.fullmatch(r"(?=.*[0-9])(?=.*[A-Za-z])[!-~]{10,}", value)
    ),
}
PII_KINDS = tuple(_VALIDATORS)

_CHUNK_BYTES = 600_000
_EXCERPT_CHARACTERS = 2000


@dataclass(frozen=True)
class PiiFinder:
    """PII detector that scans each text without truncation. Results depend only on the text itself.

    All regex matches are reported, including overlapping matches of different kinds. Tagger predictions are added
    if they pass validation and don't overlap a regex match. Null or empty text yields no spans.
    """

    tagger: Tagger

    def spans(self, text: Column | str) -> Column:
        """Return PII spans as code point offsets, sorted by kind and start. ``learned`` marks tagger predictions."""
        return_type = (
            "array<struct<kind: string, start: int, end: int, learned: boolean>>"
        )
        return make_text_udf(
            lambda texts: self.find(texts.to_pylist()), return_type, _CHUNK_BYTES
        )(text)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved."""
        return make_text_udf(self._redact, "string", _CHUNK_BYTES)(text)

    def find(
        self, texts: Sequence[str | None]
    ) -> list[list[tuple[str, int, int, bool]]]:
        """Find PII spans in in-memory texts. This is the local equivalent of ``spans``."""
        texts = [text or "" for text in texts]
        return [
            _merge_pattern_and_tagger_spans(text, tagger_spans)
            for text, tagger_spans in zip(texts, self.tagger.spans(texts))
        ]

    def _redact(self, column: pa.Array) -> list[str | None]:
        texts = column.to_pylist()
        return [
            _mask_spans(text, spans) if spans else text
            for text, spans in zip(texts, self.find(texts))
        ]


def fit_pii_finder(
    docs: DataFrame,
    labeled_examples: Sequence[tuple[str, Sequence[Span]]] = (),
    max_documents: int = 2000,
    num_synthetic: int = 6000,
    **training_options: int,
) -> PiiFinder:
    """Train a ``PiiFinder`` on any ``labeled_examples`` plus ``num_synthetic`` examples generated from ``docs``.

    Synthetic examples use one excerpt from each of up to ``max_documents`` documents, falling back to random
    letters if there is no text. ``training_options`` are passed to ``train_tagger``.
    """
    texts = docs.select("doc_id", "text").filter(col("text").isNotNull())
    start = (
        pmod(xxhash64("doc_id"), greatest(length("text") - _EXCERPT_CHARACTERS, lit(1)))
        + 1
    )
    excerpts = texts.select(
        "doc_id", substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt")
    )
    sampled_texts = [
        row.excerpt
        for row in sample_by_hash(excerpts, max_documents, "doc_id").collect()
    ]
    return PiiFinder(
        train_tagger(
            [
                *labeled_examples,
                *generate_synthetic_examples(sampled_texts, num_synthetic),
            ],
            PII_KINDS,
            **training_options,
        )
    )


def _merge_pattern_and_tagger_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, False) for span in find_pattern_spans(text)]
    if tagger_spans:
        pattern_mask = bytearray(len(text))
        for _, start, end, _ in spans:
            pattern_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in tagger_spans:
            if 1 not in pattern_mask[start:end] and _VALIDATORS[kind](text[start:end]):
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
