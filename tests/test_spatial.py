"""Test point-in-polygon matching against an exact-arithmetic reference implementation."""

import random
from fractions import Fraction

import pytest

from plumbline.operators.spatial import containing_polygons
from tests.helpers import LARGE_SCALE_CONF, multiset, frame, collect_rows, settings

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]


def find_containing_polygons(spark, points, rings):
    polygons = [
        (
            polygon_id,
            ring and [vertex and {"x": vertex[0], "y": vertex[1]} for vertex in ring],
        )
        for polygon_id, ring in enumerate(rings)
    ]
    return containing_polygons(
        frame(
            spark,
            "point int, x double, y double",
            [(n, *point) for n, point in enumerate(points)],
        ),
        frame(spark, "polygon int, ring array<struct<x: double, y: double>>", polygons),
        ["point"],
        "polygon",
    )


def strictly_inside(point, ring):
    """Check strict containment by casting a ray upwards; the library casts its ray to the right."""
    x, y = map(Fraction, point)
    crossings = 0
    for (x0, y0), (x1, y1) in zip(ring, [*ring[1:], ring[0]], strict=True):
        if x0 == x1:
            if x == x0 and min(y0, y1) <= y <= max(y0, y1):
                return False
        elif min(x0, x1) <= x <= max(x0, x1):
            intersection_y = y0 + (y1 - y0) * (x - x0) / (x1 - x0)
            if intersection_y == y:
                return False
            crossings += intersection_y > y and x < max(x0, x1)
    return crossings % 2 == 1


@pytest.mark.parametrize("path", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"])
def test_matches_reference_for_arbitrary_polygons(spark, path):
    rng = random.Random(11)
    random_rings = [
        [(rng.randint(-6, 6), rng.randint(-6, 6)) for _ in range(vertex_count)]
        for vertex_count in (3, 5, 8, 12)
    ]
    concave_ring = [(-5, -5), (-1, -5), (-1, -1), (-3, -4), (-5, -1)]
    large_ring = [(1, -(10**6)), (10**6, 0), (1, 10**6)]
    rings = [
        concave_ring,
        SQUARE,
        SQUARE[::-1],
        [(0, 0), (1, 1), (2, 2)],
        *random_rings,
        large_ring,
    ]
    points = [(x / 2, y / 2) for x in range(-13, 14) for y in range(-13, 14)]

    expected = []
    for point_id, point in enumerate(points):
        matches = [
            polygon_id
            for polygon_id, ring in enumerate(rings)
            if strictly_inside(point, ring)
        ]
        expected.append((point_id, len(matches), min(matches, default=None)))
    with settings(spark, path):
        assert collect_rows(find_containing_polygons(spark, points, rings)) == multiset(
            *expected
        )


def test_invalid_rings_and_coordinates_match_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rings = [
        None,
        [],
        SQUARE[:2],
        [*SQUARE, None],
        [*SQUARE, (None, 1)],
        [*SQUARE, (nan, 1)],
        [(1, 1)] * 3,
        SQUARE,
    ]
    points = [(2, 2), (None, 2), (2, None), (nan, 2), (inf, -inf), (1e300, 1e300)]
    assert collect_rows(find_containing_polygons(spark, points, rings)) == multiset(
        (0, 1, 7), *((n, 0, None) for n in range(1, 6))
    )
