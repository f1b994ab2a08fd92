"""Reconcile the mirror with the serving store: keys, remarks, open houses and photos."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from plumbline.functions.logic import is_not_true
from plumbline.functions.times import to_epoch_seconds
from plumbline.listings.feeds import LOOKBACK_WINDOW
from plumbline.listings.keys import LISTING_KEY, has_listing_key, filter_keyed_rows
from plumbline.listings.market import FULL_PHOTO_COUNT
from plumbline.listings.mirror import (
    SETTLING_TIME,
    get_eligible_listings,
    get_settled_listings,
)
from plumbline.listings.open_houses import (
    get_event_listing_keys,
    reconcile_event_schedules,
    explode_served_events,
    get_upcoming_events,
)
from plumbline.listings.serving import (
    is_live_from_feed,
    get_latest_documents,
    flatten_documents,
)
from plumbline.listings.tracking import get_latest_stage_records, get_known_duplicates
from plumbline.operators.reconcile import classify_count_drift, reconcile_keys
from plumbline.operators.sets import flag_keys, union_feeds
from plumbline.operators.summaries import (
    GateThresholds,
    count_where,
    collapse_unflagged_rows,
    reindex_counts,
    reconcile_verdict,
    weighted_count_where,
)
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run

_KEY_OUTCOMES = ("matched", "masked", "missing", "surplus")
_NO_DRIFT = ("match", "target_only")


def _load_eligible_listings(run: Run) -> DataFrame:
    return get_eligible_listings(
        run.table("mirror_properties"), run.table("providers"), "v2"
    )


def _label_listings(
    run: Run, start: datetime | None, end: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Return both stores' listings labelled by outcome, and the persisted live documents that have no key."""
    source_df = get_settled_listings(
        run.table("mirror_properties"),
        run.table("providers"),
        end or run.as_of - SETTLING_TIME,
        start,
    )
    live_df = flatten_documents(run.table("serving_listings")).filter(
        is_live_from_feed()
    )
    keyless_df = run.write(
        "keyless_documents",
        live_df.filter(~has_listing_key()).select("provider", "document_id"),
    )
    known_duplicates_df = get_known_duplicates(run.table("metadata_tracking"))
    labelled_df = reconcile_keys(
        source_df, filter_keyed_rows(live_df), LISTING_KEY, known_duplicates_df
    )
    if start is not None:
        labelled_df = labelled_df.filter(col("outcome") != "surplus")
    return labelled_df.withColumnRenamed("target_rows", "documents"), keyless_df


def mirror_vs_serving_keys(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Label each eligible or live listing as matched, missing, masked or surplus.

    A masked listing is a known duplicate that is intentionally excluded. Changes after ``end`` (by default,
    those in the last five hours) are not expected to be served yet. When ``start`` is set, most live listings
    fall outside the window, so surplus is not reported. Writes ``keyless_documents``.
    """
    labelled_df, _ = _label_listings(
        Run(spark, data_dir, options, "mirror_vs_serving_keys"), start, end
    )
    return labelled_df


def mirror_vs_serving_verdict(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    max_count: int = GateThresholds.count,
) -> DataFrame:
    """Aggregate :func:`mirror_vs_serving_keys` by provider and assign a verdict: pass, warn or fail.

    A provider fails on a document without a key, an empty source or more than ``max_count`` missing or
    surplus listings; fewer differences only warn. Any failing provider fails the run. Writes the missing,
    surplus and duplicate ids to ``findings`` and the result to ``summary``.
    """
    run = Run(spark, data_dir, options, "mirror_vs_serving_verdict")
    labelled_df, keyless_df = _label_listings(run, start, end)
    outcome = col("outcome")
    document_count = col("documents")
    is_finding = outcome.isin("missing", "surplus") | (document_count > 1)
    listings_df = run.materialize(
        collapse_unflagged_rows(labelled_df, ["listing_id"], is_finding)
    )
    findings_df = (
        listings_df.filter(is_finding)
        .drop("weight")
        .replace("matched", "repeated", "outcome")
    )
    run.write("findings", findings_df, ["provider"])
    counts_df = weighted_count_where(
        union_feeds([listings_df, keyless_df.withColumn("weight", lit(1))]),
        ["provider"],
        {"source_count": outcome != "surplus"}
        | {name: outcome == name for name in _KEY_OUTCOMES}
        | {
            "keyless": col("document_id").isNotNull(),
            "duplicates": greatest(document_count - 1, lit(0)),
        },
    )
    summary_df = reindex_counts(run.roster(), counts_df, "provider").withColumn(
        "verdict", reconcile_verdict(max_count)
    )
    return run.summarize(summary_df, "source_count", col("verdict") != "fail")


def remarks_funnel(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each provider's listings with private remarks at each stage: mirror, staging and serving store.

    Writes the ids of eligible listings without remarks to ``findings`` and the result to
    ``summary``. A provider fails, failing the run, only if none of its listings has remarks.
    """
    run = Run(spark, data_dir, options, "remarks_funnel")
    listings_df = run.materialize(
        _load_eligible_listings(run).select(*LISTING_KEY, "has_remarks")
    )
    has_remarks = col("has_remarks")
    has_staged_remarks = col("staged")
    run.write(
        "findings",
        listings_df.filter(~has_remarks).select(
            *LISTING_KEY, lit("no_remarks").alias("outcome")
        ),
    )

    stage_records_df = run.table("stage_records").withColumn(
        "staged", col("additional_remarks").isNotNull()
    )
    staging_df = get_latest_stage_records(stage_records_df, "staging").select(
        *LISTING_KEY, has_staged_remarks
    )
    documents_df = filter_keyed_rows(flatten_documents(run.table("serving_listings")))
    is_served = has_remarks & col("is_served")
    counts_df = count_where(
        flag_keys(listings_df, documents_df, LISTING_KEY, "is_served").join(
            staging_df, LISTING_KEY, "left"
        ),
        ["provider"],
        {
            "eligible": lit(True),
            "with_remarks": has_remarks,
            "served": is_served,
            "staged_with": has_remarks & has_staged_remarks,
            "staged_without": has_remarks & ~has_staged_remarks,
            "served_staged": is_served & has_staged_remarks,
            "served_not_staged": is_served & is_not_true(has_staged_remarks),
        },
    )
    funnel_df = reindex_counts(run.roster(), counts_df, "provider")
    return run.summarize(
        funnel_df.withColumn("passed", col("with_remarks") > 0), "eligible"
    )


def open_house_schedule_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile each listing's upcoming open houses with the serving store by local date and time label.

    Writes all results to ``listings``, those neither matched nor masked to ``findings``, and totals per
    provider and outcome to ``counts``. Fails on any finding.
    """
    run = Run(spark, data_dir, options, "open_house_schedule_check")
    listings_df = run.write(
        "listings",
        reconcile_event_schedules(
            get_event_listing_keys(_load_eligible_listings(run)),
            get_upcoming_events(run.table("open_houses"), run.as_of),
            explode_served_events(run.table("serving_listings")),
            get_known_duplicates(run.table("metadata_tracking")),
        ),
    )
    run.write(
        "counts",
        listings_df.groupBy("provider", "outcome").agg(count("*").alias("listings")),
    )
    run.report(listings_df.filter(~col("outcome").isin("match", "masked")), listings_df)
    return listings_df


def _photo_drift(run: Run, documents: DataFrame) -> DataFrame:
    source_count = col("source_photos")
    served_count = col("served_photos")
    mirror_df = _load_eligible_listings(run).select(
        *LISTING_KEY, col("photo_count").cast("long").alias("source_photos")
    )
    return (
        documents.withColumn("served_photos", col("photo_count").cast("long"))
        .join(mirror_df, LISTING_KEY, "left")
        .fillna({"source_photos": 0})
        .select(
            *LISTING_KEY,
            source_count,
            served_count,
            classify_count_drift(source_count, served_count, FULL_PHOTO_COUNT).alias(
                "outcome"
            ),
            (
                (source_count > 0)
                & (source_count < FULL_PHOTO_COUNT)
                & (source_count != served_count)
            ).alias("low_source"),
        )
    )


def mirror_photo_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify how each live listing's photo count differs from the mirror's.

    ``low_source`` flags differences where the provider itself has only one or two photos. Writes
    ``listings``, ``findings`` (listings with drift), ``counts`` per provider and outcome, and ``summary``.
    A provider passes if none of its listings is missing photos and the photo totals match for the
    listings present in both stores.
    """
    run = Run(spark, data_dir, options, "mirror_photo_drift")
    live_df = get_latest_documents(run.table("serving_listings"), is_live_from_feed())
    listings_df = run.write("listings", _photo_drift(run, live_df))
    outcome = col("outcome")
    photo_cols = ["source_photos", "served_photos"]
    run.write("findings", listings_df.filter(~outcome.isin(*_NO_DRIFT)))
    counts_df = run.write(
        "counts",
        listings_df.groupBy("provider", "outcome").agg(
            count("*").alias("listings"),
            *[F.sum(name).alias(name) for name in photo_cols],
        ),
    )
    totals_df = counts_df.groupBy("provider").agg(
        F.sum("listings").alias("listings"),
        F.sum(when(outcome == "missing", col("listings")).otherwise(0)).alias(
            "missing"
        ),
        *[
            F.sum(when(outcome == "target_only", 0).otherwise(col(name))).alias(name)
            for name in photo_cols
        ],
    )
    totals_match = col("source_photos") == col("served_photos")
    run.summarize(
        totals_df.withColumn("passed", (col("missing") == 0) & totals_match), "listings"
    )
    return listings_df


def photo_spot_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Check the photo counts of all live listings updated within ``lookback`` against the mirror.

    Detects a stalled photo loader much earlier than :func:`mirror_photo_drift`. Returns the listings whose
    counts differ and writes them to ``findings``. Fails on any finding, or if no listing was updated.
    Listings with no photos in the mirror are skipped.
    """
    run = Run(spark, data_dir, options, "photo_spot_check")
    is_recent = col("updated_at") >= to_epoch_seconds(run.as_of - lookback)
    observed = ObservedCounts(
        get_latest_documents(
            run.table("serving_listings"), is_live_from_feed() & is_recent
        )
    )
    return run.report(
        _photo_drift(run, observed.frame).filter(~col("outcome").isin(*_NO_DRIFT)),
        observed,
    )
