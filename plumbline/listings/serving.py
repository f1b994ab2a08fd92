"""Transformations and filters for the nested documents in the application's serving store.

A listing may have several documents, and a document may have no listing id. Negated predicates use
the document store's null semantics rather than SQL's: a null address is not "undisclosed".
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, when

from plumbline.functions.logic import is_null_or_not_in
from plumbline.functions.records import first_match, array_length
from plumbline.functions.times import to_epoch_seconds
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.operators.ranking import latest_per_key, top_n_per_group

RECENCY_ORDER = ["updated_at", "document_id"]

# Document statuses that are searchable, that should have a prediction, and that mean "not for sale".
INDEXED_STATUSES = ("ACTIVE", "PENDING")
PREDICTABLE_STATUSES = ("ACTIVE", "CONTINGENT", "PENDING")
OFF_MARKET_STATUSES = ("UNKNOWN", "MLS_SOLD", "OFF-MARKET")

# Placeholder for a withheld address.
UNDISCLOSED_ADDRESS = "Undisclosed Address"

# Lookback windows for the checks, by listing date and by creation time.
LISTED_LOOKBACK = timedelta(days=365)
CREATED_LOOKBACK = timedelta(days=30)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents. Nested column pruning still applies, so Spark reads only the fields a job uses.

    Adds ``photo_count``, ``event_count`` (0 unless the document is flagged as having open houses)
    and ``agent``, the first contact that is the listing agent.
    """
    agent = first_match(
        "experts_info", lambda expert: expert["expert_type"] == "listing-agent"
    )
    event_count = when(col("has_open_house"), array_length("open_house")).otherwise(0)
    return (
        documents.select("*", "current_listing.*", "site.*")
        .withColumns(
            {
                "photo_count": array_length("assets"),
                "event_count": event_count,
                "agent": agent,
            }
        )
        .withColumnRenamed("vendor_mls_id", "listing_id")
        .drop("current_listing", "site", "assets", "experts_info")
    )


def get_latest_documents(
    documents: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return each listing's latest flattened document among those that match ``condition``."""
    flat_df = filter_keyed_rows(flatten_documents(documents))
    return latest_per_key(
        flat_df if condition is None else flat_df.filter(condition),
        LISTING_KEY,
        RECENCY_ORDER,
    )


def get_latest_n_per_provider(documents: DataFrame, n: int) -> DataFrame:
    """Return each provider's ``n`` most recently updated live listings, ranked in ``recency_rank``."""
    order_by = [desc_nulls_last(name) for name in RECENCY_ORDER]
    live_df = get_latest_documents(documents, is_live_from_feed())
    return top_n_per_group(live_df, ["provider"], order_by, n, "recency_rank")


def has_off_market_status() -> Column:
    """Match documents whose status means the home is not for sale."""
    return col("listing_status").isin(*OFF_MARKET_STATUSES)


def is_disclosed() -> Column:
    """Match documents whose address is not withheld."""
    return is_null_or_not_in("address1", UNDISCLOSED_ADDRESS)


def _is_from_feed() -> Column:
    return is_null_or_not_in("listing_type", "OWN")


def is_indexed() -> Column:
    """Match active or pending documents that are in the search index."""
    return (
        col("listing_status").isin(*INDEXED_STATUSES)
        & col("to_index")
        & ~col("to_delete")
    )


def is_on_market() -> Column:
    """Match disclosed documents whose status is neither null nor off-market."""
    return ~has_off_market_status() & is_disclosed()


def is_live_from_feed() -> Column:
    """Match on-market documents, excluding the operator's own listings."""
    return is_on_market() & _is_from_feed()


def is_in_regional_search() -> Column:
    """Match documents that are visible in regional search."""
    return is_null_or_not_in("listing_status", *OFF_MARKET_STATUSES) & col("to_index")


def has_open_houses() -> Column:
    """Match disclosed feed listings that advertise open houses and are not off-market."""
    not_off_market = is_null_or_not_in("listing_status", *OFF_MARKET_STATUSES)
    return not_off_market & is_disclosed() & _is_from_feed() & col("has_open_house")


def listed_since(start: datetime) -> Column:
    """Match documents listed at or after ``start``."""
    return col("list_date") >= to_epoch_seconds(start)


def is_predictable(created_since: datetime) -> Column:
    """Match recent, active, disclosed documents, which the pricing model should have scored."""
    is_recent = col("created_at") >= to_epoch_seconds(created_since)
    return (
        col("listing_status").isin(*PREDICTABLE_STATUSES) & is_disclosed() & is_recent
    )


def is_predicted(created_since: datetime) -> Column:
    """Match recent, on-market documents that are flagged as having a prediction."""
    is_recent = col("created_at") >= to_epoch_seconds(created_since)
    return is_on_market() & col("has_offer_prediction") & is_recent


def document_filters(as_of: datetime) -> dict[str, Column]:
    """Return the live and off-market filters used by the monitors, keyed by name."""
    return {
        "indexed": is_indexed(),
        "on_market": is_live_from_feed(),
        "off_market": has_off_market_status()
        & is_disclosed()
        & listed_since(as_of - LISTED_LOOKBACK),
        "regional": is_in_regional_search(),
        "with_events": has_open_houses(),
        "predictable": is_predictable(as_of - CREATED_LOOKBACK),
        "predicted": is_predicted(as_of - CREATED_LOOKBACK),
    }
