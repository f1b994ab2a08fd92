"""Scope and validation rules for decoded feed records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from plumbline.functions.logic import (
    is_null_or_not_in,
    all_of,
    is_not_true,
    first_matching_label,
    is_true,
)
from plumbline.functions.text import non_empty
from plumbline.functions.times import in_window
from plumbline.listings.keys import has_listing_key
from plumbline.listings.market import (
    MIN_PRICE,
    STATE,
    TERMINAL_STATUSES,
    UNSUPPORTED_TYPE,
)
from plumbline.listings.providers import join_provider_settings

# Lookback window for feed checks.
LOOKBACK_WINDOW = timedelta(hours=24)

# Allowed latency for a feed change to reach the warehouse.
GRACE_PERIOD = timedelta(minutes=10)

# Records missing any of these fields are not expected in the warehouse.
REQUIRED_FIELDS = ("price", "lot_size", "living_area", "zip_code", "address")

# Off-market status codes used in history pulls.
OFF_MARKET_CODES = (
    "SOLD",
    "EXPIRED",
    "WITHDRAWN",
    "CANCELLED",
    "HOLD",
    "DELETED",
    "RENTED",
)

# Asking prices below this threshold are treated as data errors.
MIN_PLAUSIBLE_PRICE = 10_000

AUDIT_RULES = ("wrong_county", "wrong_origin", "bad_price")


def is_comparable() -> Column:
    """Return whether the warehouse is expected to load a listing record.

    JSON feed records whose id contains an uppercase C or R are out of scope.
    """
    has_excluded_id = (col("file_format") == "json") & col("listing_id").rlike("[CR]")
    return (
        has_listing_key()
        & is_null_or_not_in("status", *TERMINAL_STATUSES)
        & is_null_or_not_in("house_type", UNSUPPORTED_TYPE)
        & (col("state") == STATE)
        & all_of(col(name).isNotNull() for name in REQUIRED_FIELDS)
        & ~has_excluded_id
    )


def changed_between(start: datetime, end: datetime) -> Column:
    """Return whether a record is comparable and was modified between ``start`` and ``end``, inclusive."""
    return in_window("modified_at", start, end, "both") & is_comparable()


def classify_feed_scope(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``outcome``: the first scope check that a record fails, otherwise kept or not_comparable.

    A check is skipped if its setting is null or the provider is unknown. Otherwise null values fail.
    """
    scope = col("feed_scope")

    def is_below_minimum(column_name: str, setting: str) -> Column:
        return scope[setting].isNotNull() & is_not_true(
            col(column_name) >= scope[setting]
        )

    def is_not_allowed(column_name: str, setting: str) -> Column:
        return scope[setting].isNotNull() & is_not_true(
            array_contains(scope[setting], col(column_name))
        )

    outcome = first_matching_label(
        {
            "price": is_below_minimum("price", "min_price"),
            "photos": is_below_minimum("photo_count", "min_photos"),
            "status": is_not_allowed("status", "statuses"),
            "type": is_not_allowed("property_type", "property_types"),
            "origin": is_not_allowed("origin", "origins"),
            "kept": is_comparable(),
        },
        "not_comparable",
    )
    return (
        join_provider_settings(records, providers, "feed_scope")
        .withColumn("outcome", outcome)
        .drop(scope)
    )


def is_off_market() -> Column:
    """Return whether a history record is off-market. A null status counts as on-market."""
    return is_true(col("status").isin(*OFF_MARKET_CODES))


def audit_feed_rules(history: DataFrame, providers: DataFrame) -> DataFrame:
    """Add non-null flags for each of :data:`AUDIT_RULES`, plus ``off_market`` and ``is_valid``."""
    flags = {
        "wrong_county": is_not_true(col("county") == col("home_county")),
        "wrong_origin": is_not_true(col("origin") == col("home_origin")),
        "bad_price": is_not_true(col("price") >= MIN_PLAUSIBLE_PRICE),
        "off_market": is_off_market(),
        "is_valid": is_true(col("price") >= MIN_PRICE) & non_empty("address_number"),
    }
    setting_columns = ("home_county", "home_origin")
    return (
        join_provider_settings(history, providers, *setting_columns)
        .withColumns(flags)
        .drop(*setting_columns)
    )


def check_pull_completeness(page_counts: DataFrame) -> DataFrame:
    """Compare the received record count with the total declared by the pages of each ``pull_id``.

    Pages delivered more than once are deduplicated to the latest readable copy. ``outcome`` is failed
    (no total was read), complete, short or excess.
    """
    is_readable = col("page_fault").isNull()
    page_version = when(
        is_readable, struct("landed_at", "file_path", "declared_total", "received")
    )
    declared = col("declared")
    received = col("received")
    outcome = first_matching_label(
        {
            "complete": received == declared,
            "short": received < declared,
            "excess": received > declared,
        },
        "failed",
    )
    return (
        page_counts.filter(col("pull_id").isNotNull())
        .groupBy("pull_id", "page_no")
        .agg(
            count("*").alias("files"),
            count("page_fault").alias("unreadable"),
            F.max(page_version).alias("page"),
        )
        .groupBy("pull_id")
        .agg(
            F.sum("files").alias("files"),
            F.sum("unreadable").alias("unreadable"),
            count("page").alias("pages"),
            F.max("page.declared_total").alias("declared"),
            coalesce(F.sum("page.received"), lit(0)).alias("received"),
        )
        .withColumn("outcome", outcome)
    )
