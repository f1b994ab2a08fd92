"""Jobs for version history, duplicate detection and table maintenance."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from plumbline.functions.times import in_window, start_of_day
from plumbline.listings.duplicates import (
    resolve_duplicate_chains,
    cluster_duplicate_listings,
)
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.mirror import VERSION_ORDER
from plumbline.listings.serving import is_indexed, flatten_documents
from plumbline.listings.warehouse import get_latest_facts, get_facts_with_exclusions
from plumbline.operators.joins import lookup_by_keys, purge_keys
from plumbline.operators.sets import order_versions, union_feeds
from plumbline.operators.summaries import rollup_findings
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.sinks import partition_path, read_current_version

_HOLD_BACK_FINDINGS_SCHEMA = (
    "run_id string, provider string, listing_id string, reason string"
)


def listing_version_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Number each listing's mirror versions in update order, with copy counts and price changes."""
    run = Run(spark, data_dir, options, "listing_version_history")
    value_columns = ["listing_status", "listing_price"]
    mirror_rows = filter_keyed_rows(
        run.table("mirror_properties"), "property_id"
    ).select(*LISTING_KEY, *VERSION_ORDER, *value_columns)
    price_change = col("listing_price") - col("previous_price")
    return order_versions(
        mirror_rows, LISTING_KEY, VERSION_ORDER, {"previous_price": "listing_price"}
    ).select(
        *LISTING_KEY,
        col("version_no").cast("int"),
        *VERSION_ORDER,
        "copies",
        *value_columns,
        price_change.alias("price_change"),
    )


def duplicate_chain_roots(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Resolve each duplicate to its root primary listing and check that the root is indexed.

    A dangling reference, cycle or unindexed root makes the property unsearchable. Chains span
    providers, so the provider filter applies only to the result.
    """
    run = Run(spark, data_dir, options, "duplicate_chain_roots")
    documents = flatten_documents(run.table("serving_listings", all_providers=True))
    facts = run.table("fact_listings", all_providers=True)
    return run.chosen(
        resolve_duplicate_chains(
            facts, filter_keyed_rows(documents).filter(is_indexed())
        )
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group listings for the same property and check that each group has exactly one primary.

    Groups span providers, so the provider filter applies only to the result.
    """
    run = Run(spark, data_dir, options, "duplicate_groups")
    return run.chosen(
        cluster_duplicate_listings(run.table("fact_listings", all_providers=True))
    )


def findings_store(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    days_back: Sequence[int] = (1, 0),
) -> DataFrame:
    """Store warehouse exclusion reasons as daily runs and return a rollup of all stored runs.

    Each offset in ``days_back`` produces one run, identified by its date, over the rows loaded before that
    day began. The default reprocesses yesterday to pick up late-arriving rows and adds today. Each run
    overwrites only the ``findings`` for its own date and providers.
    """
    run = Run(spark, data_dir, options, "findings_store")
    for day_offset in days_back:
        day = start_of_day(run.as_of) - timedelta(days=day_offset)
        is_loaded = in_window("dw_update_time", end=day)
        facts = get_facts_with_exclusions(
            run.table("fact_listings").filter(is_loaded), run.table("places")
        )
        findings = facts.select(*LISTING_KEY, explode("hold_backs").alias("reason"))
        run.replace_chosen(
            partition_path(run.path("findings"), run_id=f"{day:%Y-%m-%d}"), findings
        )
    stored_findings = read_current_version(
        spark, run.path("findings"), _HOLD_BACK_FINDINGS_SCHEMA, parts=["run_id=*"]
    )
    return rollup_findings(stored_findings, ["run_id"], ["reason", "provider"])


def listing_purge(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write a new ``snapshot`` of the stage records that excludes deleted listings.

    The input table is not modified, and the deleted listing keys are written to ``purged_listings``.
    Returns before and after row counts per stage and provider, with the after count read from the snapshot.
    """
    run = Run(spark, data_dir, options, "listing_purge")
    deleted_keys = run.write(
        "purged_listings",
        get_latest_facts(run.table("fact_listings"))
        .filter(col("status") == "Delete")
        .select("provider", col("listing_id").alias("property_id")),
    )
    records = run.table("stage_records", all_providers=True)
    snapshot = run.write("snapshot", purge_keys(records, deleted_keys))

    group_by = ["stage", "provider"]
    metrics = {
        "rows_before": (records, count("*")),
        "rows_after": (snapshot, count("*")),
        "listings_removed": (
            lookup_by_keys(records, deleted_keys),
            count_distinct("property_id"),
        ),
    }
    counts = union_feeds(
        df.groupBy(*group_by).agg(count_expr.alias(name))
        for name, (df, count_expr) in metrics.items()
    )
    totals = (
        counts.fillna(0)
        .groupBy(*group_by)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    rows_removed = col("rows_before") - col("rows_after")
    return totals.select(
        *group_by,
        "rows_before",
        rows_removed.alias("rows_removed"),
        "rows_after",
        "listings_removed",
    )
