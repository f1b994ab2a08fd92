"""Identify duplicate listings using the warehouse's duplicate pointers and address matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from plumbline.functions.logic import first_matching_label, is_true
from plumbline.functions.text import blank_to_null, non_empty
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.warehouse import get_latest_facts
from plumbline.operators.graph import connected_components, resolve_roots, relabel
from plumbline.operators.joins import lookup
from plumbline.operators.sets import flag_keys
from plumbline.storage import ScratchSpace


def _build_duplicate_graph(facts: DataFrame) -> DataFrame:
    """Return the latest facts with the listing key as ``node`` and the listing it duplicates as ``target``."""
    has_target = (
        col("is_duplicated")
        & non_empty("primary_provider")
        & non_empty("primary_listing_id")
    )
    target = struct(
        col("primary_provider").alias("provider"),
        col("primary_listing_id").alias("listing_id"),
    )
    return get_latest_facts(facts).withColumns(
        {"node": struct(*LISTING_KEY), "target": when(has_target, target)}
    )


def resolve_duplicate_chains(facts: DataFrame, served: DataFrame) -> DataFrame:
    """Resolve each duplicate to its non-duplicate root listing and check whether the root is in ``served``.

    ``outcome`` is resolved, dangling (an empty pointer or an unknown listing) or cycle. The root
    columns and ``hops`` are null unless the chain is resolved.
    """
    nodes = _build_duplicate_graph(facts)
    pointers = nodes.filter(col("is_duplicated")).select("node", "target")
    chains = resolve_roots(
        ScratchSpace(facts.sparkSession, "duplicates").materialize(pointers)
    )
    roots = flag_keys(
        nodes.filter(~is_true("is_duplicated")), served, LISTING_KEY, "root_served"
    )
    is_resolved = col("root_served").isNotNull()
    return lookup(
        chains,
        roots.select(col("node").alias("end"), "root_served"),
        ["end"],
        spread_by=["node"],
    ).select(
        "node.*",
        first_matching_label(
            {"resolved": is_resolved, "cycle": col("endless")}, "dangling"
        ).alias("outcome"),
        *[
            when(is_resolved, col("end")[key]).alias(f"root_{key}")
            for key in LISTING_KEY
        ],
        when(is_resolved, col("hops").cast("int")).alias("hops"),
        "root_served",
    )


def cluster_duplicate_listings(facts: DataFrame) -> DataFrame:
    """Cluster listings that are transitively linked by address or duplicate pointer, excluding singletons.

    Each cluster is identified by its smallest listing key, and its ``verdict`` is ok, no_primary or
    several_primaries. Listings are first mapped to the smallest listing key at their address, so
    an address with many listings produces one row per listing instead of one per pair. Only
    pointers between different addresses need to be resolved by connected components.
    """
    scratch = ScratchSpace(facts.sparkSession, "duplicates")
    nodes = _build_duplicate_graph(facts).select(
        "node",
        "target",
        blank_to_null("hash_address_string").alias("address"),
        is_true(~col("is_duplicated")).alias("is_primary"),
    )
    min_node_by_address = (
        nodes.dropna(subset="address")
        .groupBy("address")
        .agg(F.min("node").alias("home"))
    )
    labeled_nodes = scratch.materialize(
        lookup(nodes, min_node_by_address, ["address"], spread_by=["node"]).select(
            "node", "target", "is_primary", coalesce("home", "node").alias("home")
        )
    )
    targets = labeled_nodes.select("node", "home").toDF("target", "target_home")
    edges = lookup(
        labeled_nodes.dropna(subset="target"),
        targets,
        ["target"],
        "inner",
        spread_by=["node"],
    )
    components = connected_components(edges.select("home", "target_home"))

    members = scratch.materialize(
        relabel(labeled_nodes.drop("target"), "home", components)
    )
    clusters = (
        members.groupBy("home")
        .agg(count("*").alias("members"), count_if("is_primary").alias("primaries"))
        .filter(col("members") > 1)
    )
    primary_count = col("primaries")
    verdict = first_matching_label(
        {"no_primary": primary_count == 0, "several_primaries": primary_count > 1}, "ok"
    )
    return lookup(members, clusters, ["home"], "inner", spread_by=["node"]).select(
        "node.*",
        *[col("home")[key].alias(f"group_{key}") for key in LISTING_KEY],
        "members",
        primary_count,
        verdict.alias("verdict"),
    )
