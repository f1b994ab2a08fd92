"""Test word splitting and the per-word result cache."""

import pyarrow as pa

from plumbline.llm.words import (
    ASCII_SPACE,
    WordCache,
    as_lists,
    split_words,
    string_parts,
)
from tests.llm.corpus import make_fuzz_texts, make_prose


def test_split_words_preserves_leading_whitespace():
    texts = pa.array(["skipped", " a  b,\nc1.", "", "é x\xa0 y "]).slice(1)
    words, offsets = split_words(texts, ASCII_SPACE, b",.")
    assert words.to_pylist() == [" a", "  b", ",", "\nc1.", "é", " x\xa0 y", " "]
    assert offsets.tolist() == [0, 4, 4, 7]


def test_each_word_is_computed_once_until_cache_is_full():
    cache_misses = []

    def encode_words(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return as_lists(*string_parts(words))

    for max_bytes, expect_eviction in ((10**6, False), (20_000, True)):
        cache_misses.clear()
        cache = WordCache(max_bytes=max_bytes)
        for seed in range(12):
            texts = [make_prose(200, seed), *make_fuzz_texts(5, seed)]
            assert list(
                map(bytes, cache.expand(pa.array(texts), encode_words).to_pylist())
            ) == list(map(str.encode, texts))
        assert (len(cache_misses) > len(set(cache_misses))) == expect_eviction
