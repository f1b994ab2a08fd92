"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

The method follows Krell et al. (2021). Its cost depends only on the window size, not on the number
of pieces in the histogram.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver rounds lengths up into at most this many buckets, giving 22,102 combinations at depth 3.
_MAX_SIZE_BUCKETS = 512
_TOLERANCE = 1e-9


class PackingStrategy(NamedTuple):
    """An ordered combination of piece ``lengths``, used to build ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> list[PackingStrategy]:
    """Return strategies that fit the window and use every piece in ``histogram`` (length to count) exactly once."""
    if any(not 1 <= length <= window for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {window}")
    available = Counter(histogram)
    return _fit_residuals(solve_strategies(available, window, depth), available, window)


def unpack_emptiest_sequences(
    strategies: list[PackingStrategy], window: int, max_padding: float
) -> tuple[list[PackingStrategy], Counter[int]]:
    """Unpack just enough of the emptiest sequences to reduce padding to ``max_padding``, or as far as possible.

    Returns the retained strategies and a length histogram of the unpacked pieces. Once split, those
    pieces always fit in the free space of the retained sequences.
    """
    total_tokens = sum(sum(lengths) * repeats for lengths, repeats in strategies)
    sequence_budget = (
        math.inf
        if max_padding >= 1
        else max(
            int(total_tokens / (window * (1 - max_padding))), -(-total_tokens // window)
        )
    )
    retained, unpacked = [], Counter()
    for lengths, repeats in sorted(
        strategies, key=lambda strategy: -sum(strategy.lengths)
    ):
        n_retained = min(repeats, sequence_budget)
        sequence_budget -= n_retained
        retained += [PackingStrategy(lengths, n_retained)] if n_retained else []
        for length in lengths:
            unpacked[length] += repeats - n_retained
    return retained, +unpacked


def solve_strategies(
    available: Counter[int], window: int, depth: int
) -> list[PackingStrategy]:
    """Find packing strategies with NNLS and subtract their pieces from ``available`` in place.

    Each combination of up to ``depth`` available sizes that fills the window is a variable, and the
    histogram is the target. Repeat counts are rounded and capped by the number of remaining pieces.
    """
    bucket_width = math.ceil(
        window
        / (_MAX_SIZE_BUCKETS if depth <= 3 else _MAX_SIZE_BUCKETS // 2 ** (depth - 2))
    )
    capacity = window // bucket_width
    buckets: dict[int, list[int]] = defaultdict(list)
    for length in sorted(+available):
        buckets[min(math.ceil(length / bucket_width), capacity)].append(length)
    combinations = list(_combinations(set(buckets), capacity, depth, capacity))
    if not combinations:
        return []
    size_matrix = np.array(
        [sizes + (0,) * (depth - len(sizes)) for sizes in combinations]
    )
    target_counts = np.array(
        [
            sum(available[length] for length in buckets[size])
            for size in range(capacity + 1)
        ],
        float,
    )
    repeats = np.rint(solve_repeats(size_matrix, target_counts))

    strategies = []
    for index in np.flatnonzero(repeats):
        remaining = int(repeats[index])
        while remaining and (
            strategy := _take_pieces(combinations[index], remaining, buckets, available)
        ):
            strategies.append(strategy)
            remaining -= strategy.repeats
    return strategies


def _combinations(
    sizes: set[int], capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield each combination of up to ``depth`` sizes that sums to ``capacity``, largest size first."""
    for size in range(min(capacity, max_size), math.ceil(capacity / depth) - 1, -1):
        if size in sizes:
            tails = (
                [()]
                if size == capacity
                else _combinations(sizes, capacity - size, depth - 1, size)
            )
            yield from ((size, *tail) for tail in tails)


def solve_repeats(size_matrix: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts whose piece usage per size best matches ``target_counts``.

    Row ``c`` of ``size_matrix`` lists the sizes in combination ``c``, padded with 0. The Lawson-Hanson
    active-set method selects no more combinations than there are sizes, which keeps the rounding error
    small. The inverse Gram matrix is updated whenever a combination enters or leaves the active set.
    """
    scale = target_counts.max()
    target = target_counts / scale
    sizes_by_position = np.ascontiguousarray(size_matrix.T)
    active = np.zeros(0, int)
    solution = np.zeros(0)
    gram_inv = np.zeros((0, 0))

    def count_usage(selected: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        usage = np.bincount(
            size_matrix[selected].ravel(),
            np.repeat(repeats, size_matrix.shape[1]),
            len(target),
        )
        usage[0] = 0
        return usage

    for _ in range(8 * len(target)):
        neg_gradient = (
            (target - count_usage(active, solution)).take(sizes_by_position).sum(axis=0)
        )
        neg_gradient[active] = 0
        entering = neg_gradient.argmax(keepdims=True)
        column = count_usage(entering, np.ones(1))
        gram_column = column[size_matrix[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if min(neg_gradient[entering[0]], schur_complement) <= _TOLERANCE:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        solution = np.append(solution, 0)
        while (
            (unconstrained := gram_inv @ target[size_matrix[active]].sum(axis=1)) < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = solution[negative] / (
                solution[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            solution = np.delete(
                np.maximum(solution + step_sizes.min() * (unconstrained - solution), 0),
                leaving,
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, axis=0), leaving, axis=1)
            active = np.delete(active, leaving)
        solution = unconstrained
    return np.bincount(active, solution * scale, len(size_matrix))


def _take_pieces(
    sizes: tuple[int, ...],
    max_repeats: int,
    buckets: Mapping[int, list[int]],
    available: Counter[int],
) -> PackingStrategy | None:
    """Allocate the longest available piece of each size, repeating as often as possible up to ``max_repeats``."""
    required: Counter[int] = Counter()
    for size in sizes:
        length = max(
            (
                length
                for length in buckets[size]
                if available[length] > required[length]
            ),
            default=None,
        )
        if length is None:
            return None
        required[length] += 1
    repeats = min(
        max_repeats, *(available[length] // count for length, count in required.items())
    )
    available.subtract({length: count * repeats for length, count in required.items()})
    return PackingStrategy(tuple(required.elements()), repeats)


def _fit_residuals(
    strategies: list[PackingStrategy], available: Counter[int], window: int
) -> list[PackingStrategy]:
    """Pack residual pieces into existing or new strategies by best-fit decreasing, a whole strategy at a time."""
    by_free_space = sorted(
        (window - sum(lengths), lengths, repeats) for lengths, repeats in strategies
    )
    for length, remaining in sorted((+available).items(), reverse=True):
        while remaining:
            best_fit = bisect_left(by_free_space, (length,))
            free_space, lengths, repeats = (
                by_free_space.pop(best_fit)
                if best_fit < len(by_free_space)
                else (window, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < repeats:
                insort(by_free_space, (free_space, lengths, repeats - n_filled))
            remaining -= per_sequence * n_filled
    return [PackingStrategy(lengths, repeats) for _, lengths, repeats in by_free_space]
