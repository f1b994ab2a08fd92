"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total gain minus the weight of the cut edges.

    A positive gain is the capacity from the source to the node, and a negative gain is the capacity from the
    node to the sink. ``edges`` are undirected ``(node, node, weight)``. Flow is pushed along shortest augmenting
    paths; the nodes still reachable from the source in the residual graph form the smallest optimal selection.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, supply, residual, source_side)
            if end is None:
                # No later augmenting path can pass through these nodes, so searches can skip them.
                for node in parents:
                    source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for tail, head in path)
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    supply: Sequence[int],
    residual: Sequence[dict[int, int]],
    source_side: Sequence[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
