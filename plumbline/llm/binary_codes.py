"""Binary quantization of unit vectors by random rotation, with unbiased cosine similarity estimates.

The encoding follows RaBitQ (Gao and Long, 2024). A vector is randomly rotated and only its signs are
stored, with a correction factor: the cosine between the vector and its signs. Rotating the signs back
and dividing by that factor gives an unbiased reconstruction whose error is orthogonal to the vector.

Every vector is encoded under two independent rotations. Using a different rotation for each vector of
a pair makes the two errors independent, so the estimate is unbiased without either exact vector.
"""

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_NUM_ROTATIONS = 2

# Short vectors are zero-padded to this many dimensions before the rotation, to produce longer codes.
_MIN_BITS = 256

# In fewer dimensions than this, a product of two errors has heavier tails than its variance suggests.
_MIN_ERROR_DIMENSIONS = 32


class Codes(NamedTuple):
    """Bit-packed ``signs`` indexed by (vector, rotation, byte), and correction ``factors`` by (vector, rotation)."""

    signs: np.ndarray
    factors: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Return the codes of the vectors at ``indices``."""
        return Codes(self.signs[indices], self.factors[indices])


class Quantizer:
    """Encodes unit vectors of a fixed dimension. The rotations are seeded, so they are identical on all executors."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self._dimensions = dimensions
        self._bits = max(_MIN_BITS, 8 * math.ceil(dimensions / 8))
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (_NUM_ROTATIONS, self._bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = (
            q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None, :]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Encode each row of ``unit_vectors``."""
        rotated = np.stack(
            [
                unit_vectors.astype(np.float32) @ rotation.T
                for rotation in self._rotations
            ],
            axis=1,
        )
        return Codes(
            np.packbits(rotated > 0, axis=2),
            np.abs(rotated).sum(axis=2) / math.sqrt(self._bits),
        )

    def estimate(self, left: Codes, right: Codes) -> np.ndarray:
        """Estimate the pairwise cosine similarity between the ``left`` and ``right`` vectors."""
        return self._restore(left, 0) @ self._restore(right, 1).T

    def standard_error(
        self, left: Codes, right: Codes, min_cosine: float
    ) -> np.ndarray:
        """Return an upper bound on the standard error of :meth:`estimate` for pairs at or above ``min_cosine``."""
        left_variance = self._noise(left, 0)[:, None]
        right_variance = self._noise(right, 1)
        cross_term = (
            left_variance
            * right_variance
            * max(self._dimensions, _MIN_ERROR_DIMENSIONS)
        )
        return np.sqrt(
            (left_variance + right_variance) * (1 - min_cosine**2) + cross_term
        )

    def may_reach(
        self, left: Codes, right: Codes, min_cosine: float, z_score: float
    ) -> np.ndarray:
        """Return whether the upper confidence bound of each pair is at least ``min_cosine``."""
        return (
            self.estimate(left, right)
            + z_score * self.standard_error(left, right, min_cosine)
            >= min_cosine
        )

    def _restore(self, codes: Codes, rotation: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes.signs[:, rotation], axis=1).astype(np.float32) * 2 - 1
        )
        return (
            signs
            @ self._rotations[rotation]
            / (math.sqrt(self._bits) * codes.factors[:, rotation, None])
        )

    def _noise(self, codes: Codes, rotation: int) -> np.ndarray:
        """Return the variance of each vector's reconstruction error along any one direction."""
        return np.maximum(codes.factors[:, rotation] ** -2 - 1, 0) / (self._bits - 1)


@lru_cache(maxsize=4)
def quantizer(dimensions: int, seed: int) -> Quantizer:
    """Return the quantizer for ``dimensions`` and ``seed``, cached per process."""
    return Quantizer(dimensions, seed)
