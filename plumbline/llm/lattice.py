"""Vectorised Viterbi segmentation of words into vocabulary pieces.

Words of equal length are batched into a matrix and processed column by column. Rolling hashes of their
substrings are looked up in a sorted index of the pieces, and an argmax over the pieces ending at each
column gives each word's backpointer.
"""

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from plumbline.llm.merges import WORD_START, MergeRules

UNKNOWN = WORD_START

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_NO_SYMBOL = 0x110000

# Longer words are rare, so they are bucketed by the next power of two and padded to share a batch.
_MAX_EXACT_WIDTH = 16

# Limit the number of cells and columns matched per batch to bound memory usage.
_MAX_BATCH_CELLS = 1 << 16
_MAX_BATCH_COLUMNS = 1 << 10

# A vectorised step costs about a dozen scalar steps, so small batches of very long words use the scalar path.
_LONG_WORD, _FEW_WORDS = 256, 8
_PAIR_CACHE_SIZE = 1 << 16


class _SuffixIndex(NamedTuple):
    """Piece suffixes of one length, sorted by hash, with each one's next shorter suffix index and piece id."""

    keys: np.ndarray
    shorter: np.ndarray
    pieces: np.ndarray


class ViterbiPaths(NamedTuple):
    """The best path ending at each symbol of a word: last piece id, last piece length and piece count."""

    pieces: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class Lattice:
    """Segments words into vocabulary ``pieces``, keyed by id.

    The best path maximises the sum of ``scores``. With ``merges``, only valid adjacent pairs are allowed,
    which leaves exactly one path: the byte-pair encoding. A symbol that is not itself in the vocabulary
    can be emitted as :data:`UNKNOWN`, scored with ``unknown_score``.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: Sequence[float],
        merges: MergeRules | None = None,
        unknown_score: float = 0.0,
    ) -> None:
        self._levels = list(_build_suffix_indexes(pieces))
        self._scores = np.array([*scores, unknown_score])
        self._merges = merges

    def best_paths(self, symbols: np.ndarray, offsets: np.ndarray) -> ViterbiPaths:
        """Compute the best path to every symbol of the words delimited by ``offsets``."""
        paths = ViterbiPaths(
            *np.empty((len(ViterbiPaths._fields), len(symbols)), np.int32)
        )
        lengths = np.diff(offsets)
        for width, word_indices in _batch_by_width(lengths):
            columns = np.arange(width)[:, None]
            in_bounds = columns < lengths[word_indices]
            positions = (offsets[word_indices] + columns)[in_bounds]
            matrix = np.full(in_bounds.shape, _NO_SYMBOL, np.uint64)
            matrix[in_bounds] = symbols[positions]
            if width > _LONG_WORD and len(word_indices) <= _FEW_WORDS:
                batch_paths = np.stack(
                    [self._advance_alone(word) for word in matrix.T], axis=2
                )
            else:
                batch_paths = self._advance(matrix)
            for field, batch_field in zip(paths, batch_paths, strict=True):
                field[positions] = batch_field[in_bounds]
        return paths

    def _advance(self, matrix: np.ndarray) -> ViterbiPaths:
        """Run the Viterbi forward pass over a symbol matrix indexed by column and word."""
        width, n_words = matrix.shape
        words = np.arange(n_words)
        best_scores = np.zeros((width + 1, n_words))
        last_ids = np.full((width + 1, n_words), WORD_START, np.int32)
        backptrs, counts = np.zeros((2, width + 1, n_words), np.int32)
        for end, candidates in enumerate(self._pieces_by_column(matrix), start=1):
            is_valid = candidates != UNKNOWN
            is_valid[0] = True
            length_idx, word_idx = np.nonzero(is_valid)
            piece_ids = candidates[length_idx, word_idx]
            starts = (end - 1 - length_idx) * n_words + word_idx
            path_scores = best_scores.take(starts) + self._scores[piece_ids]
            if self._merges:
                known = np.flatnonzero(piece_ids != UNKNOWN)
                path_scores[
                    known[
                        ~self._merges.may_follow(
                            last_ids.take(starts[known]), piece_ids[known]
                        )
                    ]
                ] = -np.inf
            scores = np.full(candidates.shape, -np.inf)
            scores[length_idx, word_idx] = path_scores
            backptrs[end] = len(scores) - scores[::-1].argmax(axis=0)
            best_scores[end], last_ids[end] = (
                scores[backptrs[end] - 1, words],
                candidates[backptrs[end] - 1, words],
            )
            counts[end] = counts[end - backptrs[end], words] + 1
        return ViterbiPaths(last_ids[1:], backptrs[1:], counts[1:])

    def _advance_alone(self, word: np.ndarray) -> np.ndarray:
        """Run a scalar version of :meth:`_advance` on one word, returning one row per :class:`ViterbiPaths` field."""
        may_follow = self._merges and lru_cache(_PAIR_CACHE_SIZE)(
            self._merges.stay_apart
        )
        best_scores = array("d", [0])
        last_ids = array("i", [WORD_START])
        backptrs = array("i", [0])
        counts = array("i", [0])
        for candidates in self._pieces_by_column(word[:, None]):
            best = (-math.inf, 1, UNKNOWN)
            for length, piece_id in enumerate(candidates[:, 0].tolist(), start=1):
                if piece_id == UNKNOWN and length > 1:
                    continue
                if (
                    piece_id == UNKNOWN
                    or not may_follow
                    or may_follow(last_ids[-length], piece_id)
                ):
                    best = max(
                        best,
                        (
                            best_scores[-length] + self._scores.item(piece_id),
                            length,
                            piece_id,
                        ),
                    )
            score, length, piece_id = best
            best_scores.append(score)
            last_ids.append(piece_id)
            backptrs.append(length)
            counts.append(counts[-length] + 1)
        return np.array([last_ids, backptrs, counts])[:, 1:]

    def _pieces_by_column(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the ids of the pieces ending at each column, indexed by ``[length - 1, word]``."""
        n_words, symbols = matrix.shape[1], matrix.ravel()
        for block_start in range(0, len(matrix), _MAX_BATCH_COLUMNS):
            block = matrix[block_start : block_start + _MAX_BATCH_COLUMNS]
            cells = np.arange(block.size)
            hashes = np.zeros(block.size, np.uint64)
            suffixes = np.zeros(block.size, np.int64)
            ids_by_length = []
            for length_idx, level in enumerate(self._levels):
                starts = cells + (block_start - length_idx) * n_words
                hashes = hashes * np.uint64(_HASH_MULTIPLIER) + symbols.take(
                    starts, mode="clip"
                )
                probes = np.searchsorted(level.keys[:-1], hashes)
                # Once the shorter suffix matches, equal hashes imply equal symbols, which rules out collisions.
                hits = np.flatnonzero(
                    (level.keys[probes] == hashes)
                    & (level.shorter[probes] == suffixes)
                    & (starts >= 0)
                )
                cells = cells[hits]
                hashes = hashes[hits]
                suffixes = probes[hits]
                ids_by_length.append(np.full(block.size, UNKNOWN, np.int32))
                ids_by_length[-1][cells] = level.pieces[suffixes]
                if not len(cells):
                    break
            stacked = np.stack(ids_by_length).reshape(len(ids_by_length), *block.shape)
            for column in range(len(block)):
                yield stacked[: block_start + column + 1, column]


def backtrack_piece_ends(paths: ViterbiPaths, offsets: np.ndarray) -> np.ndarray:
    """Follow the backpointers from the end of each word and return the index of each piece's last symbol, in order."""
    on_path = np.zeros(len(paths.pieces), bool)
    word_starts = offsets[:-1]
    positions = offsets[1:] - 1
    while (in_bounds := positions >= word_starts).any():
        word_starts = word_starts[in_bounds]
        positions = positions[in_bounds]
        on_path[positions] = True
        positions = positions - paths.lengths[positions]
    return np.flatnonzero(on_path)


def _batch_by_width(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    padded = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    widths = np.where(lengths <= _MAX_EXACT_WIDTH, lengths, padded)
    for width in np.unique(widths[widths > 0]).tolist():
        indices = np.flatnonzero(widths == width)
        batch_size = max(_MAX_BATCH_CELLS // min(width, _MAX_BATCH_COLUMNS), 1)
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            yield lengths[batch].max(), batch


def _build_suffix_indexes(pieces: Mapping[int, str]) -> Iterator[_SuffixIndex]:
    """Index every suffix of every piece by length, so that a lookup can stop at the first miss."""
    ids = {text: piece_id for piece_id, text in pieces.items()}
    texts, positions, keys = list(ids), {"": 0}, np.zeros(1, np.uint64)
    for length in range(1, max(map(len, texts)) + 1):
        texts = [text for text in texts if len(text) >= length]
        suffixes = list({text[-length:] for text in texts})
        parents = np.array([positions[suffix[1:]] for suffix in suffixes])
        keys = keys[parents] * np.uint64(_HASH_MULTIPLIER) + np.array(
            [ord(s[0]) for s in suffixes], np.uint64
        )
        keys, order = np.unique(keys, return_index=True)
        if len(keys) < len(suffixes):
            raise ValueError("two pieces of this vocabulary have the same hash")
        positions = {
            suffixes[index]: position for position, index in enumerate(order.tolist())
        }
        yield _SuffixIndex(
            keys,
            parents[order],
            np.array([ids.get(text, UNKNOWN) for text in positions], np.int32),
        )
