"""Exact integer inner products, computed several at a time using Kronecker substitution.

Corresponding components of several candidates are biased to be non-negative and packed into the bit fields
of one 64-bit word. Multiplying that word by an anchor's component multiplies all its fields, and summing
over the components leaves one inner product in each field.
"""

import math

import numpy as np

_WORD_BITS = 64

# Inner products of vectors up to this norm fit in a signed word with one bit of headroom.
MAX_NORM = 2**31


def norm_upper_bound(vectors: np.ndarray) -> int:
    """Return an integer upper bound on the L2 norm of every row."""
    return (
        math.ceil(np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)) + 1
    )


class PackedCandidates:
    """Integer ``candidates``, one per row, bit-packed for anchors with a norm of at most ``max_anchor_norm``.

    By the Cauchy-Schwarz inequality, a score's absolute value is bounded by the product of the two norms, so
    the bit fields are sized to that bound. Unit vectors scaled by 256 pack three per word, regardless of
    dimensionality. Larger norms need wider fields, so fewer fit in a word.
    """

    def __init__(self, candidates: np.ndarray, max_anchor_norm: int) -> None:
        self._count, dimensions = candidates.shape
        self._bias = norm_upper_bound(candidates)
        if max(self._bias, max_anchor_norm) > MAX_NORM:
            raise OverflowError(
                "vectors are too long for exact 64-bit scores; use a smaller scale"
            )
        self._reach = self._bias * max_anchor_norm
        self._width = (2 * self._reach).bit_length()
        self.fields = _WORD_BITS // self._width
        self._shifts = (self._width * np.arange(self.fields)).astype(np.uint64)

        n_words = math.ceil(self._count / self.fields)
        biased = np.full((self.fields * n_words, dimensions), self._bias, np.int64)
        biased[: self._count] += candidates
        by_field = biased.view(np.uint64).reshape(self.fields, n_words, dimensions)
        self._words = np.bitwise_or.reduce(by_field << self._shifts[:, None, None])

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Compute the inner product of each anchor with each candidate.

        Words are summed modulo 2**64, so negative anchor components and intermediate carries do not affect
        the result. After the bias is replaced with the score bound ``_reach``, every field lies in
        ``[0, 2 * _reach]`` and cannot overflow into the next.
        """
        anchors = anchors.astype(np.int64)
        sums = anchors.view(np.uint64) @ self._words.T
        packed_ones = (np.uint64(1) << self._shifts).sum()
        correction = self._reach - self._bias * anchors.sum(axis=1, keepdims=True)
        sums += correction.view(np.uint64) * packed_ones
        fields = sums[:, None, :] >> self._shifts[:, None] & np.uint64(
            (1 << self._width) - 1
        )
        return (
            fields.view(np.int64).reshape(len(anchors), -1)[:, : self._count]
            - self._reach
        )
