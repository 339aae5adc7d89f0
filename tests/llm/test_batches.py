"""Tests for chunking, rebatching and hashing within tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from raillake.llm.batches import iter_chunks, split_text, rebatch_by_key
from raillake.llm.words import Vocabulary, hash_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.text("ab é😀\n"), st.integers(4, 12))
def test_split_text_is_lossless_and_respects_size_and_character_boundaries(
    text, max_bytes
):
    pieces = list(split_text(text.encode(), max_bytes))
    assert "".join(piece.decode() for piece in pieces) == text
    assert all(len(piece) <= max_bytes for piece in pieces)


def test_iter_chunks_preserves_whole_texts_and_order():
    texts = ["a" * 5000, None, "", "b" * 100, "c" * 3000]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 2000)]
    assert len(chunks) > 1 and sum(chunks, []) == [text or "" for text in texts]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [2, 3, 4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]


@hypothesis_settings
@given(st.lists(st.none() | st.text("abÉé9 ,-\0"), min_size=1, max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in re.findall(r"\w+", (text or "").lower())
    ]
    actual = hash_words(pa.array(texts, pa.string()))
    assert actual.rows.tolist() == [row for row, _ in expected]
    for hashes, words in (
        (actual.hashes, [w for _, w in expected]),
        (actual.stems, [w[:4] for _, w in expected]),
    ):
        assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


def test_vocabulary_finds_only_known_hashes():
    query_hashes = np.array([5, -3, 5 + (1 << 20), 9, 1 << 62])
    assert [
        indices.tolist()
        for indices in Vocabulary(np.array([5, -3, 5])).find(query_hashes)
    ] == [[0, 1], [1, 0]]
    assert [
        indices.tolist() for indices in Vocabulary(query_hashes[:0]).find(query_hashes)
    ] == [[], []]
