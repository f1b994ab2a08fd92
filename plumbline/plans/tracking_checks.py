"""Tracking table checks for listing coverage, processing completeness and stage latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
)

from plumbline.functions.logic import all_matching_labels, first_matching_label
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.mirror import SETTLING_TIME, get_settled_listings
from plumbline.listings.serving import (
    LISTED_LOOKBACK,
    is_disclosed,
    has_off_market_status,
    listed_since,
    flatten_documents,
)
from plumbline.listings.tracking import (
    STAGE_BY_OUTPUT,
    audit_processing,
    audit_stage_order,
    get_latest_tracking,
    compute_stage_latencies,
    stage_timestamp,
    tracking_state_conditions,
)
from plumbline.operators.digests import mismatched_keys
from plumbline.operators.summaries import (
    GateThresholds,
    count_where,
    collapse_unflagged_rows,
    reindex_counts,
    misalignment_gate,
    weighted_count_where,
)
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _source(run: Run, start: datetime | None, end: datetime | None) -> DataFrame:
    return get_settled_listings(
        run.table("mirror_properties"),
        run.table("providers"),
        end or run.as_of - SETTLING_TIME,
        start,
    )


def _audit(run: Run, source: DataFrame) -> DataFrame:
    return audit_processing(source, run.table("metadata_tracking"), run.table("places"))


def mirror_vs_tracking_audit(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return eligible listings that are untracked, failed processing or have an unknown city.

    Checks listings last modified between ``start`` and ``end``. By default, only those modified in the
    last five hours are excluded. Writes ``findings`` partitioned by provider. Unknown cities do not fail
    the run, because they indicate a gap in the places table rather than a processing error.
    """
    run = Run(spark, data_dir, options, "mirror_vs_tracking_audit")
    observed = ObservedCounts(_audit(run, _source(run, start, end)))
    outcome = col("outcome")
    return run.report(
        observed.frame.filter(outcome.isNotNull()), observed, outcome != "unknown_city"
    )


def tracking_gate(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    max_ratio_pct: float = GateThresholds.ratio_pct,
    max_count: int = GateThresholds.count,
) -> DataFrame:
    """Check untracked and broken listing counts against thresholds, per provider and overall (``ALL``).

    The two counts may total at most ``max_ratio_pct`` percent of listings, and each is limited to
    ``max_count``. Writes the flagged listings to ``findings`` and the result to ``summary``.
    """
    run = Run(spark, data_dir, options, "tracking_gate")
    outcome_conditions = {
        name: col("outcome") == name for name in ("missing", "unknown_city", "broken")
    }
    audit_df = _audit(run, _source(run, start, end))
    is_flagged = col("outcome").isNotNull()
    listings_df = run.materialize(
        collapse_unflagged_rows(audit_df, ["listing_id", "city"], is_flagged)
    )
    run.write(
        "findings", listings_df.filter(is_flagged).drop("weight"), by=["provider"]
    )
    counts_df = weighted_count_where(
        listings_df, ["provider"], {"source_count": lit(True)} | outcome_conditions
    )
    gate_df = misalignment_gate(
        reindex_counts(run.roster(), counts_df, "provider"),
        "provider",
        in_ratio=["missing", "broken"],
        capped=["missing", "broken"],
        limits=GateThresholds(max_ratio_pct, max_count),
    )
    return run.summarize(gate_df, "source_count")


def primary_flag_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LISTED_LOOKBACK,
) -> DataFrame:
    """Return primary listings that are not served, and live listings whose primary flag is false or null.

    Only disclosed documents listed within ``lookback`` are considered. A primary listing may be served
    either on or off market. Writes the result to ``findings`` and fails on any finding.
    """
    run = Run(spark, data_dir, options, "primary_flag_check")
    documents_df = filter_keyed_rows(
        flatten_documents(run.table("serving_listings"))
    ).filter(is_disclosed() & listed_since(run.as_of - lookback))
    document_counts_df = count_where(
        documents_df,
        LISTING_KEY,
        {
            "live_documents": ~has_off_market_status(),
            "off_documents": has_off_market_status(),
        },
    )
    is_primary = col("is_app_primary")
    live_count = col("live_documents")
    off_market_count = col("off_documents")
    outcome = first_matching_label(
        {
            "primary_not_served": is_primary & (live_count + off_market_count == 0),
            "secondary_live": ~is_primary & (live_count > 0),
            "unknown_live": is_primary.isNull() & (live_count > 0),
        }
    )
    observed_tracking = ObservedCounts(
        get_latest_tracking(run.table("metadata_tracking")).select(
            *LISTING_KEY, is_primary
        )
    )
    classified_df = (
        observed_tracking.frame.join(document_counts_df, LISTING_KEY, "left")
        .fillna(0)
        .select(*LISTING_KEY, outcome.alias("outcome"), live_count, off_market_count)
    )
    return run.report(
        classified_df.filter(col("outcome").isNotNull()), observed_tracking
    )


def tracking_vs_stage_records(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile the tracking table's mapper and normalizer timestamps against the stored stage records.

    A listing is missing from a ``stage`` if any of its tracking rows has that stage's timestamp but no stage record
    exists, and surplus in the reverse case. The tables are compared by digest because they mostly match. Writes
    ``findings`` and fails on any finding.
    """
    run = Run(spark, data_dir, options, "tracking_vs_stage_records")
    completed_stage = explode(
        all_matching_labels(
            {
                output_name: stage_timestamp(stage).isNotNull()
                for output_name, stage in STAGE_BY_OUTPUT.items()
            }
        )
    )
    observed_tracking = ObservedCounts(
        filter_keyed_rows(run.table("metadata_tracking"), "property_id").select(
            *LISTING_KEY, completed_stage.alias("stage")
        )
    )
    records_df = filter_keyed_rows(run.table("stage_records"), "property_id").filter(
        col("stage").isin(*STAGE_BY_OUTPUT)
    )
    return run.report(
        mismatched_keys(observed_tracking.frame, records_df, [*LISTING_KEY, "stage"]),
        observed_tracking,
    )


def stage_order_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return tracked listings with missing versions or with missing, out-of-order or stale timestamps.

    Writes ``findings`` with the first violation in ``outcome`` and all violations in ``reasons``. Fails on any finding.
    """
    run = Run(spark, data_dir, options, "stage_order_audit")
    audit_df = audit_stage_order(
        run.table("metadata_tracking"), run.table("mirror_properties")
    )
    violations = all_matching_labels(
        {name: col(name) for name in audit_df.columns if name not in LISTING_KEY}
    )
    observed = ObservedCounts(audit_df)
    classified_df = observed.frame.withColumns(
        {"outcome": get(violations, 0), "reasons": array_join(violations, ",")}
    )
    return run.report(classified_df.dropna(subset="outcome"), observed).select(
        *audit_df.columns
    )


def tracking_states(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each provider's tracked listings by primary flag and by completed stages."""
    run = Run(spark, data_dir, options, "tracking_states")
    state_conditions = tracking_state_conditions()
    counts_df = count_where(
        get_latest_tracking(run.table("metadata_tracking")),
        ["provider"],
        state_conditions,
    )
    return counts_df.unpivot("provider", list(state_conditions), "state", "listings")


def stage_latency_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate latency quantiles per provider and stage, as a basis for choosing grace periods.

    The count and maximum are exact. Quantiles are approximated with mergeable sketches, which
    avoids sorting all of a provider's latencies in a single partition.
    """
    run = Run(spark, data_dir, options, "stage_latency_quantiles")
    quantiles = percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_stage_latencies(run.table("metadata_tracking"))
        .groupBy("provider", "stage")
        .agg(
            count("*").alias("measured"),
            F.max("seconds").alias("max_seconds"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
