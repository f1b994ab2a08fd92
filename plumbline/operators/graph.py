"""Resolve pointer chains and connected components in a logarithmic number of passes.

Nodes can be of any orderable type, including structs. Each pass is materialized to shared
storage, so query plans stay short and a lost executor costs at most the current pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from plumbline.operators.joins import fits_broadcast, lookup
from plumbline.operators.sets import union_feeds
from plumbline.storage import ScratchSpace

# When the pointers can be broadcast, each extra jump is a hash probe instead of a shuffle.
_JUMPS_PER_BROADCAST = 7


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node to the root of its pointer chain, at any depth.

    ``pointers`` has one row per ``node`` with its ``target``. A chain ends at the first target
    that is null or has no row. The result has ``node``, ``end``, ``hops`` and ``endless``; for a
    chain that enters a cycle, ``endless`` is true and ``end`` and ``hops`` are null.

    Uses pointer jumping: each pass replaces a node's target with its target's target, at least
    doubling the distance covered. Resolved nodes leave the active set. Any unresolved acyclic chain
    has a node adjacent to a resolved one, so if a pass resolves nothing, only cycles remain.
    """
    scratch = ScratchSpace(pointers.sparkSession, "pointers")
    done = col("done")
    active = pointers.select(
        "node", "target", lit(1).cast("long").alias("hops"), lit(False).alias("done")
    )
    resolved: list[DataFrame] = []
    while True:
        all_pointers = union_feeds([*resolved, active])
        for _ in range(_JUMPS_PER_BROADCAST if fits_broadcast(all_pointers) else 1):
            active = _jump_pointers(active, all_pointers)
        materialized = scratch.materialize(active)
        resolved.append(materialized.filter(done))
        active = materialized.filter(~done)
        if not materialized.agg(bool_or(done) & bool_or(~done)).first()[0]:
            break
    return union_feeds([*resolved, active]).select(
        "node",
        when(done, col("target")).alias("end"),
        when(done, col("hops")).alias("hops"),
        (~done).alias("endless"),
    )


def _jump_pointers(active: DataFrame, all_pointers: DataFrame) -> DataFrame:
    successors = all_pointers.toDF("target", "_target", "_hops", "_done")
    at_root = col("_hops").isNull()
    return lookup(active, successors, ["target"], spread_by=["node"]).select(
        "node",
        when(at_root, col("target")).otherwise(col("_target")).alias("target"),
        (col("hops") + coalesce("_hops", lit(0))).alias("hops"),
        coalesce("_done", lit(True)).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has two columns and is treated as undirected. The result has ``node`` and
    ``component`` for every node except the smallest of each component.

    In each phase every node points to its smallest neighbour if that is smaller than itself, the
    resulting trees are contracted with :func:`resolve_roots`, and only edges between trees remain.
    A component's node count at least halves every two phases, and the edge count never grows.
    """
    scratch = ScratchSpace(edges.sparkSession, "components")
    edges = scratch.materialize(_canonicalize_edges(edges))
    roots_by_phase = []
    while not edges.isEmpty():
        parent_pointers = edges.groupBy("high").agg(F.min("low")).toDF("node", "target")
        roots = resolve_roots(parent_pointers).select(
            "node", col("end").alias("component")
        )
        roots_by_phase.append(roots)
        contracted = relabel(relabel(edges, "high", roots), "low", roots)
        edges = scratch.materialize(_canonicalize_edges(contracted))
    labels = roots_by_phase.pop() if roots_by_phase else edges.toDF("node", "component")
    for roots in reversed(roots_by_phase):
        labels = scratch.materialize(
            relabel(roots, "component", labels).unionByName(labels)
        )
    return labels


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component``, leaving unlabelled nodes unchanged."""
    labelled = lookup(
        df, labels.toDF(node_col, "_label"), [node_col], spread_by=df.columns
    )
    return labelled.withColumn(node_col, coalesce("_label", node_col)).select(
        *df.columns
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return (
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
