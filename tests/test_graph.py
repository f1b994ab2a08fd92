"""Test root resolution and connected components against brute-force reference implementations."""

import random

import pytest

from plumbline.operators.graph import connected_components, resolve_roots
from plumbline.storage import ScratchSpace
from tests.helpers import LARGE_SCALE_CONF, multiset, frame, collect_rows, settings

JOIN_STRATEGIES = pytest.mark.parametrize(
    "path", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)


def trace_pointer_chain(pointers, node):
    current, hops = pointers[node], 1
    while current in pointers:
        current, hops = pointers[current], hops + 1
        if hops > len(pointers):
            return node, None, None, True
    return node, current, hops, False


def reference_component_labels(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@JOIN_STRATEGIES
def test_resolve_roots_matches_reference(spark, path):
    rng = random.Random(7)
    pointers = {node: rng.randrange(70) for node in range(60)}
    pointers |= {node: node + 1 for node in range(100, 120)}
    pointers |= {200: 200, 201: 202, 202: 201, 203: 201, 300: None, 301: 300}
    with settings(spark, path):
        roots_df = resolve_roots(
            frame(spark, "node int, target int", list(pointers.items()))
        )
        assert collect_rows(roots_df) == multiset(
            *(trace_pointer_chain(pointers, node) for node in pointers)
        )


def test_long_chain_and_cycle_resolve_in_few_iterations(spark, monkeypatch):
    calls, materialize = [], ScratchSpace.materialize

    def materialize_spy(scratch, df):
        calls.append(df)
        return materialize(scratch, df)

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    chain = [(node, node + 1) for node in range(3_000)]
    cycle = [(10_000 + node, 10_000 + (node + 1) % 2_000) for node in range(2_000)]
    roots_df = resolve_roots(frame(spark, "node int, target int", chain + cycle))
    assert collect_rows(roots_df) == multiset(
        *((node, 3_000, 3_000 - node, False) for node, _ in chain),
        *((node, None, None, True) for node, _ in cycle),
    )
    assert len(calls) <= 5


@JOIN_STRATEGIES
def test_connected_components_match_reference(spark, path):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 112), 12)
    edges = [
        *((rng.randrange(30), rng.randrange(30)) for _ in range(20)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 220)),
        (400, 400),
    ]
    with settings(spark, path):
        components_df = connected_components(
            frame(spark, "one int, other int", [*edges, *edges, (500, None)])
        )
        assert collect_rows(components_df) == multiset(
            *reference_component_labels(edges)
        )


def test_long_randomly_ordered_path_is_one_component(spark):
    path = random.Random(5).sample(range(500), 500)
    components_df = connected_components(
        frame(spark, "one int, other int", list(zip(path, path[1:])))
    )
    assert collect_rows(components_df) == multiset(
        *((node, 0) for node in range(1, 500))
    )
