"""Remediation jobs for failed checks: extract diagnostic rows, diff replicas and generate repair actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
)

from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.repair import (
    REPAIR_ACTIONS,
    join_indexed_documents,
    build_repair_actions,
)
from plumbline.listings.serving import is_indexed, flatten_documents
from plumbline.listings.warehouse import (
    CHILD_JOIN_KEY,
    get_latest_facts,
    filter_publishable,
    get_warehouse_events,
)
from plumbline.operators.digests import compare_tables, differences_by_key
from plumbline.operators.joins import KeySet, lookup, materialize_for_lookups
from plumbline.operators.sets import (
    distinct_rows,
    keys_except,
    tagged_union,
    union_feeds,
)
from plumbline.operators.summaries import GateThresholds, count_where
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.tables import Source, read_source

# Stores that have their own listing key columns: store -> (table, provider column, listing id column).
_KEYED_STORES = {
    "mirror": ("mirror_properties", "provider", "property_id"),
    "stages": ("stage_records", "provider", "property_id"),
    "tracking": ("metadata_tracking", "provider", "property_id"),
    "warehouse": ("fact_listings", "provider", "mlsid"),
    "serving": (
        "serving_listings",
        "current_listing.provider",
        "current_listing.vendor_mls_id",
    ),
}


def missing_listing_evidence(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    listings: Source | None = None,
) -> DataFrame:
    """Extract every store's rows for the listings that are missing from the serving store.

    ``listings`` is an optional table of ``provider`` and ``listing_id`` to look up instead. It can be any size: each
    store is prefiltered at scan time, so little more than the extract is shuffled. Writes the keys to ``listings`` and
    the unchanged rows to ``mirror``, ``stages``, ``tracking``, ``warehouse``, ``photos``, ``events`` and ``serving``.
    Returns the total and distinct counts of extracted rows per listing and store.
    """
    run = Run(spark, data_dir, options, "missing_listing_evidence")
    keys_df = (
        _find_missing_listings(run)
        if listings is None
        else filter_keyed_rows(read_source(spark, listings))
        .select(*LISTING_KEY)
        .distinct()
    )
    selected_keys_df = run.write("listings", run.chosen(keys_df))
    listing_keys = KeySet(selected_keys_df)
    extracts = {}
    for store, (table, provider_col, listing_id_col) in _KEYED_STORES.items():
        store_df = run.table(table).withColumns(
            {"provider": col(provider_col), "listing_id": col(listing_id_col)}
        )
        extracts[store] = run.write(store, listing_keys.rows_of(store_df))

    parents_df = run.materialize(
        get_latest_facts(extracts["warehouse"].drop("listing_id")).select(
            "listing_id", *CHILD_JOIN_KEY
        )
    )
    parent_keys = KeySet(parents_df.select(*CHILD_JOIN_KEY).distinct())
    child_tables = {
        "photos": run.table("dim_photos").withColumn(
            "listingkeynumeric", col("resourcerecordkey")
        ),
        "events": get_warehouse_events(run.table("open_houses")),
    }
    for store, store_df in child_tables.items():
        prefiltered_df = materialize_for_lookups(parent_keys.thin(store_df), parents_df)
        extracts[store] = run.write(
            store, lookup(prefiltered_df, parents_df, CHILD_JOIN_KEY, "inner")
        )
    return _row_counts(selected_keys_df, extracts)


def _find_missing_listings(run: Run) -> DataFrame:
    servable_df = filter_publishable(run.table("fact_listings"), "servable").select(
        *LISTING_KEY
    )
    return keys_except(
        servable_df,
        flatten_documents(run.table("serving_listings")).filter(is_indexed()),
        LISTING_KEY,
    )


def _row_counts(listings: DataFrame, extracts: dict[str, DataFrame]) -> DataFrame:
    deduplicated = {
        store: distinct_rows(df, df.columns).select(*LISTING_KEY, "copies")
        for store, df in extracts.items()
    }
    listing_stores_df = listings.withColumn("store", explode(lit(list(extracts))))
    return (
        union_feeds([listing_stores_df, tagged_union(deduplicated, "store")])
        .groupBy(*LISTING_KEY, "store")
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("row_count"),
            count("copies").alias("distinct_rows"),
        )
    )


def replica_row_diff(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    replica: Source,
    source: Source | None = None,
    keys: Sequence[str] = ("provider", "mlsid"),
) -> DataFrame:
    """Compute a row-level diff between ``replica`` and ``source``, which defaults to the warehouse's listings.

    Hash range digests are compared first, and rows only in ranges that differ. Writes unmatched rows to ``unpaired``
    with their side and number of copies. The verdict records how many rows were cleared by digest and how many were
    compared individually, and fails on any difference or if both tables are empty. Returns one row per value of
    ``keys`` that has unmatched rows, with the warehouse's ``mlsid`` renamed to ``listing_id``.
    """
    run = Run(spark, data_dir, options, "replica_row_diff")
    source_df = (
        run.table("fact_listings")
        if source is None
        else run.chosen(read_source(spark, source))
    )
    comparison = compare_tables(source_df, run.chosen(read_source(spark, replica)))
    observed = ObservedCounts(comparison.unpaired)
    unmatched_df = run.write("unpaired", observed.frame, by=["side"])
    metrics = {
        "findings": observed.counts["rows"],
        "checked": comparison.cleared + comparison.compared,
    }
    passed = metrics["checked"] > 0 and metrics["findings"] == 0
    run.record_verdict(
        passed, **metrics, cleared=comparison.cleared, compared=comparison.compared
    )
    return differences_by_key(source_df, unmatched_df, keys).withColumnRenamed(
        "mlsid", "listing_id"
    )


def serving_repair_feed(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    max_count: int = GateThresholds.count,
) -> DataFrame:
    """Generate the inserts, updates and deletes that sync the serving store with the warehouse.

    A very large number of inserts or deletes more likely indicates bad input than a corrupt store, so a provider's feed
    is released only if it has at most ``max_count`` of each. Writes all ``actions`` partitioned by provider, then each
    provider's counts and verdict to ``summary``, and finally the feed to apply to ``released``, which excludes
    providers over the limit. A rerun overwrites the feeds of the selected providers. The run fails if any feed is
    withheld or if both stores are empty.
    """
    run = Run(spark, data_dir, options, "serving_repair_feed")
    serving_df = run.table("serving_listings")
    joined_df = run.materialize(
        join_indexed_documents(
            run.table("fact_listings"), run.table("dim_photos"), serving_df
        )
    )
    action_filters = {
        f"{action}s": col("action") == action for action in REPAIR_ACTIONS
    }
    observed = ObservedCounts(
        build_repair_actions(joined_df, serving_df), **action_filters
    )
    actions_df = run.write("actions", observed.frame, by=["provider"])

    counts_df = count_where(
        union_feeds([actions_df, joined_df.select("provider")]),
        ["provider"],
        action_filters,
    )
    summary_df = run.write(
        "summary",
        counts_df.withColumn("released", greatest("inserts", "deletes") <= max_count),
    )
    release_flags_df = summary_df.select("provider", "released")
    flagged_actions_df = lookup(
        actions_df,
        release_flags_df,
        ["provider"],
        spread_by=["listing_id", "document_id"],
    )
    run.replace_chosen(
        run.path("released"),
        flagged_actions_df.filter("released").drop("released"),
        by=["provider"],
    )
    totals = {name: lit(observed.counts[name]) for name in action_filters}
    run.conclude(
        summary_df, bool_and("released"), **totals, held_back=count_if(~col("released"))
    )
    return flagged_actions_df
