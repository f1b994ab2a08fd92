"""Test that the best lattice path for a long word is independent of batch size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.lattice import Lattice
from plumbline.llm.merges import MergeRules
from plumbline.llm.words import code_points

PIECES = ["a", "b", "aa", "ab", "ba", "aab", "abab"]
RANKS = {("a", "b"): 0, ("a", "a"): 1, ("b", "a"): 2, ("a", "ab"): 3, ("ab", "ab"): 4}

# Many paths tie under these scores.
SCORES = [-1, -1, -2, -2, -1, -3, -3]


@pytest.mark.parametrize("merges", [None, MergeRules(PIECES, RANKS)])
@pytest.mark.parametrize("n_words", [1, 3])
def test_best_paths_for_long_words_are_independent_of_batch_size(merges, n_words):
    rng = random.Random(4)
    lattice = Lattice(dict(enumerate(PIECES)), SCORES, merges, unknown_score=-9)
    words = ["".join(rng.choices("aaaabbb?", k=1_100 + 7 * i)) for i in range(20)]
    full_batch_paths = lattice.best_paths(*code_points(pa.array(words)))
    small_batch_paths = lattice.best_paths(*code_points(pa.array(words[:n_words])))
    for full, prefix in zip(full_batch_paths, small_batch_paths, strict=True):
        assert np.array_equal(full[: len(prefix)], prefix)
