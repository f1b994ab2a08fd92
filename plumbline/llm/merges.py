"""Validation of adjacent pieces in a byte-pair encoding (BPE).

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces. This turns greedy merging into a lattice search.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

WORD_START = -1

# Byte-to-code-point mapping for byte-level vocabularies. Printable bytes map to themselves; the rest map
# to consecutive code points starting at U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = [
    byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte)
    for byte in range(256)
]

_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# One step in a piece's merge history: (first symbol, last symbol, rank of the next merge).
Stage = tuple[str, str, float]


class MergeRules:
    """Validates pairs of ``pieces`` against merge ``ranks``. The lowest rank merges first, leftmost on ties."""

    def __init__(
        self, pieces: Sequence[str], ranks: Mapping[tuple[str, str], float]
    ) -> None:
        self._pieces = pieces
        self._ranks = ranks
        self._histories: dict[int, list[Stage] | None] = {}
        self._verdicts: np.ndarray | None = None

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow its ``left`` piece, which can be :data:`WORD_START`.

        Results are cached in a fixed-size hash table. Each slot stores ``2 * pair_key + is_valid``.
        """
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = (left.astype(np.int64) - WORD_START) * len(self._pieces) + right
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            uncached_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            lefts, rights = np.divmod(uncached_keys, len(self._pieces))
            is_valid = np.fromiter(
                map(self.stay_apart, (lefts + WORD_START).tolist(), rights.tolist()),
                bool,
            )
            self._verdicts[slots[misses]] = entries[misses] = (
                2 * uncached_keys + is_valid
            )[inverse]
        return (entries & 1).astype(bool)

    def stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in rank order and check that no merge applies across their boundary."""
        right_history = self._history(right)
        if right_history is None or left == WORD_START:
            return right_history is not None
        left_history = self._history(left)
        if left_history is None:
            return False
        left_step = right_step = 0
        while True:
            _, left_symbol, left_rank = left_history[left_step]
            right_symbol, _, right_rank = right_history[right_step]
            boundary_rank = self._ranks.get((left_symbol, right_symbol), math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[Stage] | None:
        """Return the merge stages that build a piece from its own text, or None if the merges never produce it."""
        if piece_id not in self._histories:
            symbols, stages = list(self._pieces[piece_id]), []
            while True:
                ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(symbols)]
                min_rank = min(ranks, default=math.inf)
                stages.append((symbols[0], symbols[-1], min_rank))
                if min_rank == math.inf:
                    break
                pos = ranks.index(min_rank)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = stages if len(symbols) == 1 else None
        return self._histories[piece_id]
