"""Exact top-k retrieval for one query: term-at-a-time on short posting lists, document-at-a-time on long ones.

Implements the hybrid of Fontoura et al. (2011). Short lists are fully summed into accumulators. These form an
extra posting list whose upper bound is its maximum score, far tighter than the sum of its terms' bounds. The
lists are then traversed in document order with MaxScore pruning (Turtle and Flood, 1995).
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappush, heapreplace
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class ScoredPostingList(NamedTuple):
    """Ascending document ordinals (``places``), each scoring ``weight`` times an impact of at most ``peak``."""

    places: np.ndarray
    impacts: np.ndarray
    peak: int
    weight: int = 1

    @property
    def bound(self) -> int:
        """Upper bound on this list's contribution to any document's score."""
        return self.weight * self.peak

    def gains_at(self, ordinals: np.ndarray) -> np.ndarray:
        """Return this list's score contribution for each given document, or 0 if it is absent."""
        indices = np.minimum(self.places.searchsorted(ordinals), len(self.places) - 1)
        return self.weight * self.impacts[indices] * (self.places[indices] == ordinals)


class PostingCursor:
    """A forward-only cursor over a posting list; ``place`` is the current document ordinal."""

    __slots__ = ("_impacts", "_index", "_places", "_weight", "place")

    def __init__(self, postings: ScoredPostingList) -> None:
        self._places = memoryview(postings.places)
        self._impacts = memoryview(postings.impacts)
        self._weight = postings.weight
        self._index, self.place = 0, self._places[0]

    def pass_over(self, ordinal: int) -> int:
        """Advance past a document and return this list's contribution to its score."""
        if self.place > ordinal:
            return 0
        ordinals = self._places
        index = self._index
        score = 0
        if self.place < ordinal:
            index = bisect_left(ordinals, ordinal, index)
        if index < len(ordinals) and ordinals[index] == ordinal:
            score = self._weight * self._impacts[index]
            index += 1
        self._index, self.place = index, (
            ordinals[index] if index < len(ordinals) else math.inf
        )
        return score


def top_k_documents(
    posting_lists: Sequence[ScoredPostingList], k: int, max_short_length: float
) -> list[tuple[int, int]]:
    """Return ``(ordinal, score)`` for the top ``k`` documents scoring above 0, breaking ties by lowest ordinal.

    Lists of at most ``max_short_length`` documents are scored term-at-a-time. This only affects performance.
    """
    short_lists = [
        postings
        for postings in posting_lists
        if len(postings.places) <= max_short_length
    ]
    long_lists = [
        postings
        for postings in posting_lists
        if len(postings.places) > max_short_length
    ]
    if not short_lists:
        return _max_score_search(long_lists, k, 1)
    ordinals, scores = _accumulate_scores(short_lists)
    threshold = 1
    if len(ordinals) >= k:
        # Fully score the top k accumulators to get a lower bound on the final top-k threshold.
        top_indices = np.argpartition(scores, -k)[-k:]
        threshold = int(
            sum(
                (postings.gains_at(ordinals[top_indices]) for postings in long_lists),
                scores[top_indices],
            ).min()
        )
    is_candidate = scores >= threshold - sum(postings.bound for postings in long_lists)
    accumulators = (
        [
            ScoredPostingList(
                ordinals[is_candidate], scores[is_candidate], int(scores.max())
            )
        ]
        if is_candidate.any()
        else []
    )
    return _max_score_search([*long_lists, *accumulators], k, threshold)


def _accumulate_scores(
    posting_lists: Sequence[ScoredPostingList],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum scores across posting lists and return the ordinals and totals of documents with a non-zero total."""
    scores = np.zeros(
        max(int(postings.places[-1]) for postings in posting_lists) + 1, np.int64
    )
    for postings in posting_lists:
        scores[postings.places] += postings.weight * postings.impacts
    ordinals = np.flatnonzero(scores)
    return ordinals, scores[ordinals]


def _max_score_search(
    posting_lists: Sequence[ScoredPostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` documents scoring at least ``threshold``, which rises as results are found.

    Non-essential lists, whose upper bounds sum to less than the threshold, generate no candidates. They are only
    probed for the essential lists' candidates, highest bound first, while the candidate can still reach the threshold.
    """
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cursors = [PostingCursor(postings) for postings in posting_lists]
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    heap: list[tuple[int, int]] = []
    while True:
        n_nonessential = bisect_left(cumulative_bounds, threshold)
        essential_cursors = cursors[n_nonessential:]
        ordinal = min([cursor.place for cursor in essential_cursors], default=math.inf)
        if ordinal == math.inf:
            return [
                (-neg_ordinal, score)
                for score, neg_ordinal in sorted(heap, reverse=True)
            ]
        score = sum([cursor.pass_over(ordinal) for cursor in essential_cursors])
        while (
            n_nonessential
            and score + cumulative_bounds[n_nonessential - 1] >= threshold
        ):
            n_nonessential -= 1
            score += cursors[n_nonessential].pass_over(ordinal)
        if score >= threshold:
            (heappush if len(heap) < k else heapreplace)(heap, (score, -ordinal))
            if len(heap) == k:
                threshold = heap[0][0] + 1
