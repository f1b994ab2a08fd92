"""Planar geometry on rings: arrays of ``struct<x, y>`` whose last vertex connects to the first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    greatest,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from plumbline.functions.logic import ColumnOrName, column, is_true
from plumbline.functions.records import array_length


def is_finite(value: Column) -> Column:
    """Check whether a value is finite; false for null, NaN and positive or negative infinity."""
    return is_true(F.abs(value) < float("inf"))


def is_polygon(ring: ColumnOrName) -> Column:
    """Check whether a ring has at least three vertices, all with finite coordinates."""
    all_finite = forall(
        ring, lambda vertex: is_finite(vertex["x"]) & is_finite(vertex["y"])
    )
    return (array_length(ring) >= 3) & all_finite


def ring_edges(ring: ColumnOrName) -> Column:
    """Return the ring's edges as ``struct<x0, y0, x1, y1>``, each oriented so that ``y0 <= y1``."""
    ring = column(ring)

    def make_edge(lower: Column, upper: Column) -> Column:
        return struct(
            lower["x"].alias("x0"),
            lower["y"].alias("y0"),
            upper["x"].alias("x1"),
            upper["y"].alias("y1"),
        )

    next_vertices = concat(F.slice(ring, 2, array_length(ring)), F.slice(ring, 1, 1))
    return zip_with(
        ring,
        next_vertices,
        lambda a, b: when(a["y"] <= b["y"], make_edge(a, b)).otherwise(make_edge(b, a)),
    )


def contains_point(edges: ColumnOrName, x: Column, y: Column) -> Column:
    """Check whether a point is strictly inside :func:`ring_edges`, using ray casting (even-odd rule).

    Each edge to the right of the point toggles the result. A point on an edge or vertex sets the
    accumulator to null, which propagates through the remaining edges and is returned as false.
    """

    def toggle_on_crossing(inside: Column, edge: Column) -> Column:
        x0, y0, x1, y1 = (edge[name] for name in ("x0", "y0", "x1", "y1"))
        cross_product = (x1 - x0) * (y - y0) - (x - x0) * (y1 - y0)
        return (
            when((y < y0) | (y > y1), inside)
            .when(
                (cross_product == 0) & x.between(least(x0, x1), greatest(x0, x1)), None
            )
            .when((cross_product > 0) & (y < y1), ~inside)
            .otherwise(inside)
        )

    return is_true(aggregate(edges, lit(False), toggle_on_crossing))
