"""Tokenize UTF-8 texts into words and word shingles, represented as 64-bit hashes.

Words are delimited by ASCII whitespace. Case folding applies only to the ASCII letters A to Z.
"""

import numpy as np
from pyspark.sql import Column

from wayfold.llm.arrays import Ragged, splitmix64
from wayfold.llm.batches import make_text_udf


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return make_text_udf(
        lambda texts: word_bounds(Ragged.from_bytes(texts))[0].sizes, "long"
    )(text)


def word_bounds(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's word start offsets in the concatenated buffer, and the word lengths in bytes."""
    in_word = np.concatenate(
        [[False], (texts.values != 32) & (texts.values - np.uint8(9) > 4), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def hash_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's word hashes, in order, and the word lengths in bytes."""
    starts, lengths = word_bounds(texts)
    lowercased = np.zeros(len(texts.values) + 8, np.uint8)
    lowercased[:-8] = (
        texts.values | (texts.values - np.uint8(65) < 26).view(np.uint8) << 5
    )
    uint64_view = np.ndarray(len(texts.values), "<u8", lowercased, strides=1)

    chunk_starts = Ragged.ranges(starts.values, (lengths + 7) // 8, step=8)
    bytes_left = (
        chunk_starts.spread(starts.values + lengths) - chunk_starts.values
    ).view(np.uint64)
    chunks = uint64_view[chunk_starts.values] << 64 - 8 * np.minimum(bytes_left, 8)
    return (
        starts.holding(
            chunk_starts.reduce(splitmix64(chunks ^ splitmix64(bytes_left)))
        ),
        lengths,
    )


def shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every run of ``width`` consecutive words. A text with 1 to ``width - 1`` words yields one shingle."""
    word_counts = word_hashes.sizes
    starts = Ragged.ranges(
        word_hashes.offsets[:-1],
        np.maximum(word_counts - width + 1, np.minimum(word_counts, 1)),
    )
    available_words = starts.spread(word_counts)
    hashes = np.zeros(len(starts.values), np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | 1
    ):
        hashes += (
            word_hashes.values.take(starts.values + offset, mode="clip")
            * multiplier
            * (available_words > offset)
        )
    return starts.holding(splitmix64(hashes))


def text_shingles(texts: Ragged, width: int) -> Ragged:
    """Return the shingle hashes of each text, in order."""
    return shingles(hash_words(texts)[0], width)


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text."""
    return text_shingles(texts, width).tally()[0]
