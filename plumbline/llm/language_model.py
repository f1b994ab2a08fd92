"""A linear-chain conditional random field that labels each word with its language."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.crf import ChainBatch
from plumbline.llm.words import (
    ASCII_SPACE,
    WordCache,
    as_lists,
    code_points,
    list_parts,
    lengths_to_offsets,
    split_words,
)

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimum document frequency for a word to be included in a language's lexicon.
_LEXICON_MIN_TEXTS = 3

# Training chains are built from monolingual runs: approximate words per run, and runs per chain.
_RUN_WORDS = 12
_RUNS_PER_CHAIN = 4

_EPOCHS = 30
_LEARNING_RATE = 0.2
_L2_PENALTY = 2.0

# Clip the gap between a word's emission scores to this many nats to prevent underflow in products.
_MAX_EMISSION_SCORE = 30.0


class _Features(NamedTuple):
    """Hashed features for a batch of words, the word index of each feature, and per-word lexicon flags."""

    hashed: np.ndarray
    owners: np.ndarray
    in_lexicon: np.ndarray


class LanguageModel:
    """Scores each word by its affixes, character n-grams and lexicon entries, and adjacent words by
    a learned transition weight.

    Words are tokens split on ASCII whitespace that contain at least one letter; only their letters are used.
    """

    def __init__(
        self, texts: Sequence[str], labels: Sequence[str], seed: int = 0
    ) -> None:
        """Train on monolingual texts by maximising the conditional likelihood."""
        self.languages = sorted(set(labels))
        n_languages = len(self.languages)
        self._weights = np.zeros((n_languages, 1 << _FEATURE_BITS), np.float32)
        self._lexicon_weights, self.transitions = np.zeros(
            (2, n_languages, n_languages), np.float32
        )
        self._memo = WordCache(marks=b"")

        words, offsets = split_words(pa.array(texts, pa.string()), ASCII_SPACE, b"")
        normalized = _normalize_words(words)
        has_letters = pc.utf8_length(normalized).to_numpy() > 0
        encoded = normalized.filter(has_letters).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))[has_letters]
        label_ids = np.array([self.languages.index(label) for label in labels], int)[
            text_ids
        ]

        _, first_occurrences = np.unique(
            text_ids * len(encoded.dictionary) + word_ids, return_index=True
        )
        doc_freqs = np.zeros((len(encoded.dictionary), n_languages), int)
        np.add.at(
            doc_freqs, (word_ids[first_occurrences], label_ids[first_occurrences]), 1
        )
        in_lexicon = (doc_freqs >= _LEXICON_MIN_TEXTS).any(axis=1)
        self._lexicon = encoded.dictionary.filter(in_lexicon)
        self._lexicon_flags = np.pad(
            doc_freqs[in_lexicon] >= _LEXICON_MIN_TEXTS, ((0, 1), (0, 0))
        ).astype(np.float32)

        if len(word_ids):
            order, lengths = _simulate_code_switching(
                text_ids, np.random.default_rng(seed)
            )
            self._fit(
                self._features(encoded.dictionary),
                word_ids[order],
                label_ids[order],
                lengths,
            )

    def _fit(
        self,
        features: _Features,
        word_ids: np.ndarray,
        label_ids: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fit the weights with AdaGrad. The gradient is each feature's observed count minus its expected count."""
        n_languages = len(self.languages)
        chains = ChainBatch(lengths)
        observed = np.eye(n_languages, dtype=np.float32)[label_ids]
        non_initial = np.delete(
            np.arange(len(label_ids)), lengths_to_offsets(lengths)[:-1]
        )
        observed_transitions = observed[non_initial - 1].T @ observed[non_initial]
        parameters = (self._weights, self._lexicon_weights, self.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(_EPOCHS):
            expected = chains.marginals(
                self._potentials(features)[word_ids], np.exp(self.transitions), True
            )
            errors = np.stack(
                [
                    np.bincount(word_ids, error)
                    for error in (observed - expected.labels).T
                ]
            )
            gradients = (
                np.stack(
                    [
                        np.bincount(
                            features.hashed, e[features.owners], 1 << _FEATURE_BITS
                        )
                        for e in errors
                    ]
                ),
                (errors @ features.in_lexicon).T,
                observed_transitions - expected.transitions,
            )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient -= _L2_PENALTY * parameter
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)

    def _features(self, words: pa.Array) -> _Features:
        hashes, word_ids = map(
            np.concatenate, zip(*_hashed_substrings(words), strict=True)
        )
        lexicon_indices = (
            pc.index_in(words, value_set=self._lexicon).fill_null(-1).to_numpy()
        )
        feature_indices = (
            hashes * _HASH_MULTIPLIER >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)
        return _Features(
            feature_indices, word_ids, self._lexicon_flags[lexicon_indices]
        )

    def _potentials(self, features: _Features) -> np.ndarray:
        scores = features.in_lexicon @ self._lexicon_weights
        for label, weights in enumerate(self._weights):
            scores[:, label] += np.bincount(
                features.owners, weights.take(features.hashed), len(scores)
            )
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_EMISSION_SCORE)
        )

    def _word_potentials(self, words: pa.Array) -> pa.ListArray:
        normalized = _normalize_words(words)
        has_letters = pc.utf8_length(normalized).to_numpy() > 0
        potentials = self._potentials(self._features(normalized.filter(has_letters)))
        return as_lists(
            potentials.ravel(), lengths_to_offsets(has_letters * len(self.languages))
        )

    def label_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the language probabilities of every word, and the word offsets of each text."""
        n_languages = len(self.languages)
        if not n_languages:
            return np.zeros((0, 1), np.float32), np.zeros(len(texts) + 1, np.int64)
        potentials, offsets = list_parts(
            self._memo.expand(texts, self._word_potentials)
        )
        chains = ChainBatch(np.diff(offsets) // n_languages)
        return (
            chains.marginals(
                potentials.reshape(-1, n_languages), np.exp(self.transitions)
            ).labels,
            offsets // n_languages,
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word, keeping only its letters and the combining marks that follow them."""
    trimmed = pc.utf8_lower(pc.ascii_trim(words, ASCII_SPACE.decode() + ",."))
    needs_cleaning = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), r"^\PL+|[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_cleaning, cleaned)


def _hashed_substrings(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, word indices) for the character n-grams, prefixes and suffixes of the words."""
    chars, offsets = code_points(words)
    lengths = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = offsets[word_ids + 1] - np.arange(len(chars))
    hashes = np.ones(len(chars), np.uint64)
    for length in range(1, max(*_NGRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
        hashes = (hashes + np.roll(chars, 1 - length)) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            yield hashes[remaining_chars >= length], word_ids[remaining_chars >= length]
        if length in _AFFIX_LENGTHS:
            long_enough = np.flatnonzero(lengths >= length)
            yield hashes[offsets[long_enough]] + np.uint64(1), long_enough
            yield hashes[offsets[long_enough + 1] - length] + np.uint64(2), long_enough


def _simulate_code_switching(
    text_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split the words into runs and concatenate them in random order; return the word order and chain lengths.

    Labels are per document, so without this augmentation the model would learn that the language never changes.
    """
    is_run_start = (np.diff(text_ids, prepend=-1) != 0) | (
        rng.random(len(text_ids)) < 1 / _RUN_WORDS
    )
    run_ids = rng.permutation(is_run_start.sum())[is_run_start.cumsum() - 1]
    return np.argsort(run_ids, kind="stable"), np.bincount(run_ids // _RUNS_PER_CHAIN)
