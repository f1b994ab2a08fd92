"""Batched forward-backward algorithm for linear-chain conditional random fields (CRFs)."""

from typing import NamedTuple

import numpy as np

from plumbline.llm.words import lengths_to_offsets


class Marginals(NamedTuple):
    """Per-position label probabilities and expected label-to-label transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


class ChainBatch:
    """A batch of concatenated sequences with the given lengths.

    Internally, positions are packed in time-major order, with sequences sorted by descending length. The
    sequences active at a time step then form a contiguous block, so one matrix product advances them all.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        batch_sizes = np.bincount(lengths, minlength=1)[:0:-1].cumsum()[::-1]
        offsets = lengths_to_offsets(batch_sizes)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = np.arange(lengths.sum()) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        self._places = offsets[steps] + np.repeat(ranks, lengths)
        self._steps = [
            (slice(prev, prev + count), slice(curr, curr + count))
            for prev, curr, count in zip(
                offsets[:-2].tolist(), offsets[1:-1].tolist(), batch_sizes[1:].tolist()
            )
        ]

    def marginals(
        self,
        potentials: np.ndarray,
        transitions: np.ndarray,
        count_transitions: bool = False,
    ) -> Marginals:
        """Compute exact marginals from positive ``potentials`` (position, label) and ``transitions`` (label, label)."""
        emissions = np.empty_like(potentials)
        emissions[self._places] = potentials
        transitions = transitions.astype(emissions.dtype)
        ones = np.ones((emissions.shape[1], 1), emissions.dtype)

        # Forward pass: rescale `emissions` so that each position's beliefs sum to 1.
        beliefs = emissions / (emissions @ ones)
        for prev, curr in self._steps:
            prior = beliefs[prev] @ transitions
            emissions[curr] /= (prior * emissions[curr]) @ ones
            beliefs[curr] = prior * emissions[curr]

        # Backward pass: multiply each position's backward message into `emissions` and `beliefs`.
        transition_sums = np.zeros_like(transitions)
        for prev, curr in reversed(self._steps):
            if count_transitions:
                transition_sums += beliefs[prev].T @ emissions[curr]
            beta = emissions[curr] @ transitions.T
            emissions[prev] *= beta
            beliefs[prev] *= beta
        beliefs /= beliefs @ ones
        return Marginals(
            beliefs.take(self._places, axis=0), transition_sums * transitions
        )
