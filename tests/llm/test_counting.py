"""Test word hashing and corpus-wide counts against pure Python tokenization and counting."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, edge_case_rows, random_text
from wayfold.llm import counting
from wayfold.llm.arrays import Ragged
from wayfold.llm.corpus import DistinctTexts
from wayfold.llm.words import hash_words
from wayfold.session import session_settings


@settings(max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text("aAbZ[@\x00é \t\r\x0e\N{NO-BREAK SPACE}")
        | st.text("aaaaaaaaab ", max_size=60)
    )
)
def test_hashes_match_iff_words_match(texts):
    hashes, _ = hash_words(Ragged.from_bytes(pa.array(texts, pa.string())))
    words = [(text or "").encode().lower().split() for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@pytest.mark.parametrize(
    "max_fan_out", [100, 9, 4], ids=["one hop", "two hops", "three hops"]
)
def test_returns_global_word_counts_for_each_text(spark, max_fan_out):
    rows = [
        (doc_id, random_text(doc_id, 200, "abcd")) for doc_id in range(200)
    ] + edge_case_rows()
    expected = Counter(
        word
        for text in {text or "" for _, text in rows}
        for word in text.encode().lower().split()
    )

    def hash_batch(batch: pa.Table) -> Ragged:
        return hash_words(Ragged.from_bytes(batch["text"]))[0]

    def attach_counts(batch: pa.Table, lookup_counts: counting.CountLookup) -> dict:
        hashes = hash_batch(batch)
        return {
            "text": batch["text"],
            "counts": hashes.holding(lookup_counts(hashes.values)).to_lists(),
        }

    with session_settings(
        spark, {counting.SHARD_BYTES: 10_000, counting.MAX_FAN_OUT: max_fan_out}
    ):
        texts_df = DistinctTexts(documents(spark, rows)).rows
        schema = "text string, counts array<long>"
        actual = counting.map_with_global_counts(
            texts_df,
            lambda batch: (hash_batch(batch).values, None),
            attach_counts,
            schema,
        ).collect()
    assert len(actual) == texts_df.count()
    assert all(
        counts == [expected[word] for word in text.encode().lower().split()]
        for text, counts in actual
    )
