"""Reconciliation checks between the warehouse and the application's serving store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, upper, when

from plumbline.functions.logic import is_not_true, first_matching_label, percent
from plumbline.functions.text import non_empty
from plumbline.functions.times import in_window
from plumbline.listings.contacts import (
    FACT_CONTACTS,
    INLINE_CONTACTS,
    join_agent_office,
)
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.places import get_zip_coverage, aggregate_service_flags
from plumbline.listings.serving import (
    is_indexed,
    listed_since,
    get_latest_documents,
    flatten_documents,
)
from plumbline.listings.warehouse import (
    count_events,
    count_photos,
    filter_delivered_photos,
    explain_missing,
    get_facts_with_exclusions,
    filter_publishable,
)
from plumbline.operators.joins import lookup, materialize_for_lookups
from plumbline.operators.reconcile import (
    align_by_key,
    reconcile_child_counts,
    reconcile_fields,
)
from plumbline.operators.summaries import (
    GateThresholds,
    count_where,
    collapse_unflagged_rows,
    reindex_counts,
    misalignment_gate,
    rollup_findings,
    aggregate_grouping_sets,
    weighted_count_where,
)
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run

# By default, documents listed before this date are not traced to the warehouse.
TRACE_START = datetime(2020, 1, 1, tzinfo=UTC)


def _load_indexed_documents(run: Run) -> DataFrame:
    return get_latest_documents(run.table("serving_listings"), is_indexed())


def _reconcile_serving(
    run: Run, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Join servable and indexed listings by key, returning both statuses and the served photo count."""
    servable_df = filter_publishable(run.table("fact_listings"), "servable")
    has_time_window = start is not None or end is not None
    if has_time_window:
        servable_df = servable_df.filter(in_window("modificationtimestamp", start, end))
    return align_by_key(
        servable_df.select(*LISTING_KEY, col("house_status").alias("warehouse_status")),
        _load_indexed_documents(run).select(
            *LISTING_KEY, col("listing_status").alias("serving_status"), "photo_count"
        ),
        LISTING_KEY,
        surplus=not has_time_window,
    )


def serving_alignment_gate(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    max_ratio_pct: float = GateThresholds.ratio_pct,
    max_count: int = GateThresholds.count,
) -> DataFrame:
    """Check warehouse-to-serving mismatches against thresholds, per provider and overall (``ALL``).

    Missing listings, surplus listings and listings without photos may total at most ``max_ratio_pct``
    percent of servable listings. Missing and surplus counts are each limited to ``max_count``. A provider
    with no servable listings fails. If ``start`` or ``end`` is set, only listings modified in that window
    are checked and surplus listings are not reported. Writes the mismatched IDs to ``findings`` and the
    result to ``summary``.
    """
    run = Run(spark, data_dir, options, "serving_alignment_gate")
    outcome = col("outcome")
    is_mismatch = outcome != "matched"
    matched_without_photos = ~is_mismatch & (col("photo_count") == 0)
    classified_df = _reconcile_serving(run, start, end).withColumn(
        "outcome", first_matching_label({"no_photos": matched_without_photos}, outcome)
    )
    listings_df = run.materialize(
        collapse_unflagged_rows(
            classified_df.select(*LISTING_KEY, outcome), ["listing_id"], is_mismatch
        )
    )
    run.write(
        "findings", listings_df.filter(is_mismatch).drop("weight"), by=["provider"]
    )
    mismatch_conditions = {
        name: outcome == name for name in ("missing", "surplus", "no_photos")
    }
    counts_df = weighted_count_where(
        listings_df,
        ["provider"],
        {"source_count": outcome != "surplus"} | mismatch_conditions,
    )
    gate_df = misalignment_gate(
        reindex_counts(run.roster(), counts_df, "provider"),
        "provider",
        in_ratio=list(mismatch_conditions),
        capped=["missing", "surplus"],
        limits=GateThresholds(max_ratio_pct, max_count),
    )
    return run.summarize(gate_df, "source_count")


def warehouse_vs_serving_listings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return listings that are missing from the index, are surplus in it or have a status mismatch.

    Writes ``findings`` partitioned by provider and fails on any finding.
    """
    run = Run(spark, data_dir, options, "warehouse_vs_serving_listings")
    status_differs = upper("warehouse_status") != col("serving_status")
    outcome = first_matching_label({"status": status_differs}, col("outcome"))
    observed = ObservedCounts(_reconcile_serving(run), only=col("outcome") != "surplus")
    classified_df = observed.frame.select(
        *LISTING_KEY, outcome.alias("outcome"), "warehouse_status", "serving_status"
    )
    return run.report(classified_df.filter(col("outcome") != "matched"), observed)


def serving_lead_trace(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    since: datetime = TRACE_START,
) -> DataFrame:
    """Return indexed listings that are not servable in the warehouse, with the first exclusion reason.

    Documents listed before ``since`` are ignored. Duplicates include the ID of their primary listing.
    Writes ``findings``, plus ``counts`` per reason and provider, and fails on any finding.
    """
    run = Run(spark, data_dir, options, "serving_lead_trace")
    observed_served = ObservedCounts(
        filter_keyed_rows(flatten_documents(run.table("serving_listings")))
        .filter(is_indexed() & listed_since(since))
        .groupBy(*LISTING_KEY)
        .agg(count("*").alias("documents"))
    )
    reason = explain_missing()[0]
    findings_df = run.report(
        observed_served.frame.join(
            get_facts_with_exclusions(run.table("fact_listings"), run.table("places")),
            LISTING_KEY,
            "left",
        )
        .filter(is_not_true("servable"))
        .select(
            *LISTING_KEY,
            "documents",
            reason.alias("reason"),
            when(reason == "duplicated", col("primary_listing_id")).alias(
                "primary_listing_id"
            ),
        ),
        observed_served,
    )
    run.write("counts", rollup_findings(findings_df, ["reason"], ["provider"]))
    return findings_df


def warehouse_vs_serving_photos(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return listings whose served photo count differs from the warehouse's delivered photo count.

    Writes ``findings`` partitioned by provider and fails on any finding.
    """
    run = Run(spark, data_dir, options, "warehouse_vs_serving_photos")
    publishable_df = filter_publishable(run.table("fact_listings"))
    expected = ObservedCounts(
        count_photos(
            publishable_df, filter_delivered_photos(run.table("dim_photos")), "expected"
        )
    )
    actual_df = _load_indexed_documents(run).select(
        *LISTING_KEY, col("photo_count").alias("actual")
    )
    return run.report(
        reconcile_child_counts(expected.frame, actual_df, LISTING_KEY), expected
    )


def warehouse_vs_serving_open_houses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return listings whose served open house count differs from the warehouse's count of complete records.

    The ``missing`` and ``surplus`` outcomes mean that one side has no open houses. Writes ``findings``
    partitioned by provider and fails on any finding.
    """
    run = Run(spark, data_dir, options, "warehouse_vs_serving_open_houses")
    publishable_df = filter_publishable(run.table("fact_listings"))
    expected = ObservedCounts(
        count_events(
            publishable_df, run.table("open_houses"), "expected", complete_only=True
        )
    )
    actual_df = _load_indexed_documents(run).select(
        *LISTING_KEY, col("event_count").alias("actual")
    )
    mismatches_df = reconcile_child_counts(
        expected.frame.filter(col("expected") > 0),
        actual_df.filter(col("actual") > 0),
        LISTING_KEY,
    )
    return run.report(mismatches_df.drop("difference").fillna(0), expected)


def warehouse_vs_serving_contacts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile each served listing's agent and office fields against the warehouse.

    Writes ``findings`` partitioned by provider and fails on any finding.
    """
    run = Run(spark, data_dir, options, "warehouse_vs_serving_contacts")
    publishable_df = filter_publishable(run.table("fact_listings"))
    lookup_dfs = run.table("contacts"), run.table("providers")
    observed = ObservedCounts(publishable_df.select(*LISTING_KEY, *FACT_CONTACTS))
    expected_df = join_agent_office(
        materialize_for_lookups(observed.frame, *lookup_dfs), *lookup_dfs
    )
    actual_df = (
        _load_indexed_documents(run)
        .filter(col("agent").isNotNull())
        .select(*LISTING_KEY, "agent.*")
    )
    return run.report(
        reconcile_fields(expected_df, actual_df, LISTING_KEY, list(INLINE_CONTACTS)),
        observed,
    )


def zip_coverage_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate the ZIP codes of each provider's indexed listings against the coverage table.

    Each ZIP code is classified as ``uncovered`` (no coverage row), ``flag_differs``, ``out_of_service`` or
    ``aligned``, and is returned with its provider's percentage of misaligned ZIP codes. Writes ``zips``,
    ``findings`` and ``totals`` (per provider and overall), and fails if any ZIP code is misaligned.
    """
    run = Run(spark, data_dir, options, "zip_coverage_check")
    indexed_df = flatten_documents(run.table("serving_listings")).filter(
        is_indexed() & col("provider").isNotNull() & non_empty("zip_code")
    )
    flags_df = aggregate_service_flags(
        indexed_df, ["provider", "zip_code"], "in_service_area", "listing_flag"
    )
    listing_flag = col("listing_flag")
    coverage_flag = col("coverage_flag")
    outcome = first_matching_label(
        {
            "uncovered": coverage_flag.isNull(),
            "flag_differs": listing_flag != coverage_flag,
            "out_of_service": ~coverage_flag,
        },
        "aligned",
    )
    zips_df = run.write(
        "zips",
        lookup(flags_df, get_zip_coverage(run.table("places")), ["zip_code"]).select(
            "provider",
            "zip_code",
            listing_flag,
            coverage_flag,
            outcome.alias("outcome"),
        ),
    )
    is_misaligned = col("outcome") != "aligned"
    run.report(zips_df.filter(is_misaligned), zips_df, by=())
    counts_df = aggregate_grouping_sets(
        zips_df,
        [["provider"], []],
        {"zips": count("*"), "misaligned": count_if(is_misaligned)},
    )
    totals_df = run.write(
        "totals", counts_df.withColumn("misaligned_pct", percent("misaligned", "zips"))
    )
    return lookup(zips_df, totals_df.select("provider", "misaligned_pct"), ["provider"])


def idle_coverage_zips(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return in-service ZIP codes that have no indexed listings from any provider.

    This is the reverse of :func:`zip_coverage_check`. ``documents`` counts the ZIP code's serving documents
    in any state. A high count suggests an indexing failure; zero suggests that no feed covers the ZIP code.
    """
    run = Run(spark, data_dir, options, "idle_coverage_zips")
    documents_df = flatten_documents(run.table("serving_listings", all_providers=True))
    counts_df = count_where(
        documents_df, ["zip_code"], {"documents": lit(True), "indexed": is_indexed()}
    )
    in_service_df = get_zip_coverage(run.table("places")).filter(
        col("coverage_flag") & non_empty("zip_code")
    )
    return (
        reindex_counts(in_service_df, counts_df, "zip_code")
        .filter(col("indexed") == 0)
        .select("zip_code", "documents")
    )
