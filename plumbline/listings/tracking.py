"""Track each listing's progress through the processing stages and the records each stage stored."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, unix_micros, unix_millis, when

from plumbline.functions.logic import (
    all_matching_labels,
    any_of,
    is_not_true,
    first_matching_label,
    is_true,
)
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.mirror import VERSION_ORDER, get_latest_mirror
from plumbline.listings.places import canonicalize_city
from plumbline.operators.ranking import latest_per_key

# The processing stages, in order.
STAGES = (
    "mapper",
    "basic_filter",
    "normalizer",
    "mark_filter",
    "enrichment",
    "duplicate_cleaner",
)

# These columns are all non-null for a fully processed listing.
REQUIRED_TRACKING_COLUMNS = (
    "is_app_primary",
    "mapper_timestamp",
    "enrichment_timestamp",
    "duplicate_cleaner_timestamp",
)

# The stages that run strictly in sequence, and those that record their code version.
SEQUENTIAL_STAGES = ("mapper", "basic_filter", "normalizer", "mark_filter")
VERSIONED_STAGES = ("normalizer", "enrichment", "basic_filter")

# Maps each stored output to the stage whose timestamp confirms it was produced.
STAGE_BY_OUTPUT = {"mapped": "mapper", "normalized": "normalizer"}


def stage_timestamp(stage: str) -> Column:
    """Return the column that records when a listing passed ``stage``."""
    return col(f"{stage}_timestamp")


def tracking_state_conditions() -> dict[str, Column]:
    """Return the condition for each tracking state, keyed by name. States are not mutually exclusive."""
    is_primary = col("is_app_primary")
    stage_conditions = {stage: stage_timestamp(stage).isNotNull() for stage in STAGES}
    has_dedup_result = is_primary.isNotNull() | col("duplicate_type").isNotNull()
    return {
        "touched": has_dedup_result | any_of(stage_conditions.values()),
        "primary": is_primary,
        "not_primary": ~is_primary,
        "not_primary_or_unknown": is_not_true(is_primary),
    } | stage_conditions


def get_latest_tracking(tracking: DataFrame) -> DataFrame:
    """Return the latest tracking row for each listing."""
    return latest_per_key(
        filter_keyed_rows(tracking, "property_id"), LISTING_KEY, ["last_update_date"]
    )


def get_known_duplicates(tracking: DataFrame) -> DataFrame:
    """Return the keys of listings marked as not primary, which are intentionally excluded."""
    return (
        get_latest_tracking(tracking)
        .filter(~col("is_app_primary"))
        .select(*LISTING_KEY)
    )


def filter_stage_records(stage_records: DataFrame, stage: str) -> DataFrame:
    """Return every record version that ``stage`` stored for each listing."""
    return filter_keyed_rows(stage_records.filter(col("stage") == stage), "property_id")


def get_latest_stage_records(stage_records: DataFrame, stage: str) -> DataFrame:
    """Return the latest record that ``stage`` stored for each listing."""
    return latest_per_key(
        filter_stage_records(stage_records, stage), LISTING_KEY, VERSION_ORDER
    )


def audit_processing(
    source: DataFrame, tracking: DataFrame, places: DataFrame
) -> DataFrame:
    """Return every source listing with its ``city`` and an ``outcome``, which is null on success.

    The outcome is missing (no stage processed it), unknown_city (so it could not be processed) or
    broken. For a broken listing, ``null_marks`` lists the :data:`REQUIRED_TRACKING_COLUMNS` that
    are null in its latest tracking row in the ``touched`` state.
    """
    null_cols = all_matching_labels(
        {name: col(name).isNull() for name in REQUIRED_TRACKING_COLUMNS}
    )
    touched_df = tracking.filter(tracking_state_conditions()["touched"]).withColumn(
        "marks", array_join(null_cols, ",")
    )
    null_cols_csv = col("marks")
    outcome = first_matching_label(
        {
            "missing": null_cols_csv.isNull(),
            "unknown_city": ~col("has_city"),
            "broken": null_cols_csv != "",
        }
    )
    return (
        canonicalize_city(source.select(*LISTING_KEY, "city"), places)
        .join(
            get_latest_tracking(touched_df).select(*LISTING_KEY, null_cols_csv),
            LISTING_KEY,
            "left",
        )
        .select(
            *LISTING_KEY,
            "city",
            outcome.alias("outcome"),
            when(outcome == "broken", null_cols_csv).alias("null_marks"),
        )
    )


def audit_stage_order(tracking: DataFrame, mirror: DataFrame) -> DataFrame:
    """Flag whether each listing's latest tracking row is incomplete, out of order or stale relative to the mirror."""
    has_null_timestamp = any_of(
        stage_timestamp(stage).isNull() for stage in (*SEQUENTIAL_STAGES, "enrichment")
    )
    is_out_of_order = any_of(
        stage_timestamp(prev) > stage_timestamp(curr)
        for prev, curr in pairwise(SEQUENTIAL_STAGES)
    )
    flags = {
        "null_stamp": has_null_timestamp,
        "out_of_order": ~has_null_timestamp & is_out_of_order,
        "null_version": any_of(
            col(f"{stage}_version").isNull() for stage in VERSIONED_STAGES
        ),
    }
    tracked_at = col("last_update_date")
    is_stale = tracked_at.isNull() | is_true(
        tracked_at <= unix_millis("mls_update_date")
    )
    return (
        get_latest_tracking(tracking.withColumns(flags))
        .join(
            get_latest_mirror(mirror).select(*LISTING_KEY, "mls_update_date"),
            LISTING_KEY,
            "left",
        )
        .select(*LISTING_KEY, *flags, is_stale.alias("stale"))
    )


def compute_stage_latencies(tracking: DataFrame) -> DataFrame:
    """Return ``provider``, ``stage`` and the ``seconds`` since the previous stage, per listing and stage.

    Stage transitions with missing or out-of-order timestamps are dropped.
    """
    latencies = {
        curr: (unix_micros(stage_timestamp(curr)) - unix_micros(stage_timestamp(prev)))
        / 1e6
        for prev, curr in pairwise(STAGES)
    }
    return (
        get_latest_tracking(tracking)
        .withColumns(latencies)
        .unpivot("provider", list(latencies), "stage", "seconds")
        .filter(col("seconds") >= 0)
    )
