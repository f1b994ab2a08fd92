"""Warehouse fact rows, their publishing rules, and their photos and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, bool_or, col, count, lit, size, when

from plumbline.functions.logic import all_matching_labels, all_of, is_not_true, is_true
from plumbline.functions.text import non_empty
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.market import MIN_PRICE, TERMINAL_STATUSES, UNSUPPORTED_TYPE
from plumbline.listings.places import canonicalize_city
from plumbline.operators.joins import attach_child_counts
from plumbline.operators.ranking import latest_per_key

# Warehouse statuses that are on the market, and those that are never served.
LIVE_STATUSES = ("Active", "Pending")
UNSERVED_STATUSES = ("UNKNOWN", "Sold")

# The status code of a successful delivery, for both listings and photos.
DELIVERED_STATUS_CODE = 200

NOT_IN_WAREHOUSE = "not_in_warehouse"
UNEXPLAINED = "unexplained"

# The join key between a fact row and its photos and events.
CHILD_JOIN_KEY = ["provider", "listingkeynumeric"]


def publishing_modes() -> dict[str, Column]:
    """Return the filter condition for each publishing mode. A null in any checked column fails the filter.

    *Publishable* listings are active or pending. *Servable* ones may have any status but unknown
    or sold. *Still open* ones only have to be unflagged and not closed at the provider.
    """
    is_unflagged = ~col("is_duplicated") & ~col("is_filter")
    is_displayable = (
        is_unflagged
        & (col("housetype") != UNSUPPORTED_TYPE)
        & col("zipcode").isNotNull()
        & col("internetentirelistingdisplay")
    )
    return {
        "publishable": is_displayable & col("house_status").isin(*LIVE_STATUSES),
        "servable": is_displayable & ~col("house_status").isin(*UNSERVED_STATUSES),
        "still_open": is_unflagged & ~col("status").isin(*TERMINAL_STATUSES),
    }


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return each listing's latest fact row, with a flag for each of :func:`publishing_modes`."""
    flags = {mode: is_true(condition) for mode, condition in publishing_modes().items()}
    flagged_df = filter_keyed_rows(facts, "mlsid").withColumns(flags)
    return latest_per_key(
        flagged_df, LISTING_KEY, ["modificationtimestamp", "dw_update_time"]
    )


def filter_publishable(facts: DataFrame, mode: str = "publishable") -> DataFrame:
    """Return the :func:`get_latest_facts` rows to serve under ``mode``, one of :func:`publishing_modes`."""
    return get_latest_facts(facts).filter(col(mode))


def exclusion_rules() -> dict[str, Column]:
    """Return the conditions that exclude a listing from serving, keyed by reason, most informative first."""
    return {
        "duplicated": col("is_duplicated"),
        "city": ~col("has_city"),
        "zip": col("zipcode").isNull(),
        "delivery": is_not_true(col("delivery_status") == DELIVERED_STATUS_CODE),
        "price": is_not_true(col("listingprice") >= MIN_PRICE),
        "house_type": col("housetype") == UNSUPPORTED_TYPE,
        "filtered": col("is_filter"),
        "status": is_not_true(col("house_status").isin(*LIVE_STATUSES)),
    }


def get_facts_with_exclusions(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Return :func:`get_latest_facts` with ``hold_backs``, an array of all matching :func:`exclusion_rules`."""
    facts_with_city = canonicalize_city(filter_keyed_rows(facts, "mlsid"), places)
    return get_latest_facts(
        facts_with_city.withColumn("hold_backs", all_matching_labels(exclusion_rules()))
    )


def aggregate_exclusions_by_id(facts_with_exclusions: DataFrame) -> DataFrame:
    """Aggregate :func:`get_facts_with_exclusions` by ``listing_id`` alone, for sources with no provider.

    ``listings`` counts the providers that use the id; ``hold_backs`` is the union of their exclusion reasons.
    """
    reason_flags = {
        reason: bool_or(array_contains("hold_backs", reason))
        for reason in exclusion_rules()
    }
    return facts_with_exclusions.groupBy("listing_id").agg(
        count("*").alias("listings"),
        all_matching_labels(reason_flags).alias("hold_backs"),
    )


def explain_missing() -> Column:
    """Return the reasons a listing is missing, for use after a left join to :func:`get_facts_with_exclusions`.

    The array is never empty: with no exclusion reasons it holds not_in_warehouse or unexplained.
    """
    reasons = col("hold_backs")
    return (
        when(reasons.isNull(), lit([NOT_IN_WAREHOUSE]))
        .when(size(reasons) == 0, lit([UNEXPLAINED]))
        .otherwise(reasons)
    )


def has_precise_geocode() -> Column:
    """Match fact rows that have a complete, rooftop-accurate location and a valid street address."""
    has_full_location = all_of(
        col(name).isNotNull() for name in ("zipcode", "county", "latitude", "longitude")
    )
    has_valid_address = non_empty("listingaddress") & ~col("listingaddress").startswith(
        "0"
    )
    return (col("accuracy") == "ROOFTOP") & has_full_location & has_valid_address


def filter_delivered_photos(photos: DataFrame) -> DataFrame:
    """Return the valid photo rows that have a URL and were delivered."""
    return photos.filter(
        (col("mediastatus") == "Valid")
        & (col("delivery_code") == DELIVERED_STATUS_CODE)
        & col("mediaurl").isNotNull()
    )


def get_keyed_photos(photos: DataFrame) -> DataFrame:
    """Rename the photos' foreign key so they can be joined to listings on :data:`CHILD_JOIN_KEY`."""
    return photos.withColumnRenamed("resourcerecordkey", "listingkeynumeric")


def get_warehouse_events(open_houses: DataFrame) -> DataFrame:
    """Return the open houses stored in the warehouse."""
    return open_houses.filter(col("store") == "warehouse")


def count_photos(listings: DataFrame, photos: DataFrame, count_col: str) -> DataFrame:
    """Return the listing key of each latest fact row, with its photo count in ``count_col``."""
    return _count_children(listings, get_keyed_photos(photos), count_col)


def count_events(
    listings: DataFrame,
    open_houses: DataFrame,
    count_col: str,
    complete_only: bool = False,
) -> DataFrame:
    """Return the listing key of each latest fact row, with its warehouse open house count in ``count_col``.

    With ``complete_only``, count only open houses that have a date, a start time and an end time.
    """
    events = get_warehouse_events(open_houses)
    if complete_only:
        required_cols = ("openhousedate", "openhousestarttime", "openhouseendtime")
        events = events.filter(all_of(col(name).isNotNull() for name in required_cols))
    return _count_children(listings, events, count_col)


def _count_children(
    listings: DataFrame, children: DataFrame, count_col: str
) -> DataFrame:
    parents = listings.select(*LISTING_KEY, "listingkeynumeric")
    return attach_child_counts(
        parents, children, CHILD_JOIN_KEY, count_col, LISTING_KEY
    ).select(*LISTING_KEY, count_col)
