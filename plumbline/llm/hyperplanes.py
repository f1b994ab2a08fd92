"""Random-hyperplane locality-sensitive hashing (LSH): similar unit vectors share a bucket with high probability.

A model's embeddings tend to be anisotropic, which would skew them into a few buckets. The hyperplanes therefore
contain their mean direction, the *axis*, and hash only the residual orthogonal to it, whose norm is the *radius*.

The residuals of two vectors at angle ``a`` are at most ``asin(sin(a) / r)`` apart, where ``r`` is the larger radius.
Each vector is hashed into as many tables as that angle requires at its own radius, so every pair has enough tables
in common. Vectors so close to the axis that they would need too many tables form the *core*, a dedicated bucket.

Clustered data can still cause bucket skew. Extra hyperplanes split those buckets at the cost of more tables, so
their number is also tuned, using the pairwise angles in a sample. The longer keys are mapped back to the original
number of buckets, since the overhead of many tiny buckets would outweigh the savings.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Sentinel key in table 0 (reserved for the core) for vectors outside the core.
NO_BUCKET = -1

_MAX_EXTRA_BITS = 24

# A sampled vector's bucket sizes are estimated from its angles to this many reference vectors.
_NUM_REFERENCE_VECTORS = 512


class LshParams(NamedTuple):
    """The number of hyperplane ``bits`` per key and the number of hash ``tables``."""

    bits: int
    tables: int


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float, block_rows: int
) -> LshParams:
    """Choose enough bits for buckets of half a block, and enough tables to meet ``miss_rate`` at radius 1."""
    bits = max(math.ceil(math.log2(max(2 * n_vectors / block_rows, 1))), 1)
    return LshParams(
        bits, int(_num_tables_required(np.array(math.acos(threshold)), bits, miss_rate))
    )


def _num_tables_required(angles: np.ndarray, bits: int, miss_rate: float) -> np.ndarray:
    """Return the number of tables needed to meet ``miss_rate`` at each angle.

    A random hyperplane separates two vectors with probability angle / pi.
    """
    table_miss_probs = np.maximum(1 - (1 - angles / math.pi) ** bits, miss_rate / 2)
    return np.ceil(math.log(miss_rate) / np.log(table_miss_probs)).astype(np.int64)


def _bit_collision_probabilities(rests: np.ndarray) -> np.ndarray:
    """Return each residual's per-bit collision probability with evenly spaced reference rows (0 for self-pairs)."""
    directions = rests / np.maximum(np.linalg.norm(rests, axis=1, keepdims=True), 1e-12)
    reference_indices = np.arange(
        0, len(rests), math.ceil(len(rests) / _NUM_REFERENCE_VECTORS)
    )
    probs = (
        1
        - np.arccos(np.clip(directions @ directions[reference_indices].T, -1, 1))
        / math.pi
    )
    probs[reference_indices, np.arange(len(reference_indices))] = 0
    return probs


@dataclass(frozen=True)
class Hyperplanes:
    """LSH tables for pairs at cosine similarity ``threshold``, with an optional unit axis per embedding size."""

    bits: int
    threshold: float
    miss_rate: float
    seed: int
    axes: Mapping[int, np.ndarray] = field(default_factory=dict)
    core_radius: float = 1.0
    extra_bits: int = 0

    def fitted(self, samples: Iterable[np.ndarray], n_blocks: float) -> "Hyperplanes":
        """Return a copy fitted to unit-vector ``samples``, one per embedding size, from ``n_blocks`` blocks of data.

        The key length and core radius are chosen to minimise shuffle cost: a vector is shuffled once per block of
        each bucket it is assigned to. The sample affects only this cost, never the miss rate.
        """
        samples = list(samples)
        if not samples:
            return self
        sums = [unit_vectors.sum(axis=0) for unit_vectors in samples]
        with_axes = replace(
            self,
            axes={
                len(vec): vec / np.linalg.norm(vec) for vec in sums if vec @ vec > 1e-9
            },
        )
        residuals, radii = zip(*map(with_axes._rests, samples), strict=True)
        radii = np.concatenate(radii)
        bit_probs = list(map(_bit_collision_probabilities, residuals))
        candidates, key_probs = [], [probs**self.bits for probs in bit_probs]
        for extra_bits in range(_MAX_EXTRA_BITS + 1):
            bucket_fractions = np.concatenate(
                [probs.mean(axis=1) * len(probs) for probs in key_probs]
            ) / len(radii)
            hash_collision_prob = (1 - 0.5**extra_bits) * 0.5**self.bits
            # A bucket's last block is half empty on average.
            bucket_blocks = np.maximum(
                n_blocks * (bucket_fractions + hash_collision_prob) + 0.5, 1
            )
            candidates.append(
                replace(with_axes, extra_bits=extra_bits)._with_cheapest_core(
                    radii, bucket_blocks, n_blocks
                )
            )
            key_probs = list(map(np.multiply, key_probs, bit_probs))
        return min(candidates, key=itemgetter(0))[1]

    def _with_cheapest_core(
        self, radii: np.ndarray, bucket_blocks: np.ndarray, n_blocks: float
    ) -> tuple[float, "Hyperplanes"]:
        """Return the minimum shuffle cost, in rows per vector, and a copy with the core radius that achieves it.

        ``bucket_blocks`` is the estimated size of each vector's buckets, in blocks.
        """
        order = np.argsort(radii)
        radii = np.append(radii[order], 1.0)
        bucket_blocks = np.append(bucket_blocks[order], 1.0)
        tables = self._tables_at(radii)
        core_fractions = np.arange(len(radii)) / len(radii)
        lsh_costs = (
            (bucket_blocks.cumsum() - bucket_blocks) * tables
            + (bucket_blocks * tables)[::-1].cumsum()[::-1]
        ) / len(radii)
        costs = np.where(
            radii > math.sqrt(1 - self.threshold**2),
            lsh_costs + n_blocks * core_fractions**2,
            np.inf,
        )
        return costs.min(), replace(self, core_radius=float(radii[costs.argmin()]))

    def buckets(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket keys, with each vector's core table key first, and the key count per vector."""
        residuals, radii = self._rests(unit_vectors)
        counts = 1 + self._tables_at(np.maximum(radii, self.core_radius))
        offsets = counts.cumsum() - counts
        keys = np.empty(counts.sum(), np.int64)
        keys[offsets] = np.where(radii < self.core_radius, 0, NO_BUCKET)
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1], self.bits])
        for table in range(1, counts.max()):
            planes = rng.standard_normal(
                (unit_vectors.shape[1], self.bits + self.extra_bits)
            )
            in_table = counts > table
            weights = np.append(
                1 << np.arange(self.bits),
                rng.integers(1, 1 << self.bits, self.extra_bits),
            )
            keys[offsets[in_table] + table] = (
                (residuals[in_table] @ planes > 0) @ weights % (1 << self.bits)
            )
        return keys, counts

    def _rests(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        axis = self.axes.get(unit_vectors.shape[1], np.zeros(unit_vectors.shape[1]))
        projections = unit_vectors @ axis
        return unit_vectors - np.outer(projections, axis), np.sqrt(
            np.maximum(1 - projections**2, 0)
        )

    def _tables_at(self, radii: np.ndarray) -> np.ndarray:
        sine = math.sqrt(1 - self.threshold**2)
        angles = np.arctan2(sine, np.sqrt(np.maximum(radii**2 - sine**2, 0)))
        return _num_tables_required(angles, self.bits + self.extra_bits, self.miss_rate)
