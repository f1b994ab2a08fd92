"""Repair actions that sync the search index with the warehouse.

Each publishable listing should have exactly one indexed document, matching the warehouse on :data:`SERVED_COLUMNS`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, upper

from plumbline.functions.logic import any_of, first_matching_label
from plumbline.functions.text import null_to_blank
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.serving import (
    is_indexed,
    get_latest_documents,
    flatten_documents,
)
from plumbline.listings.warehouse import (
    CHILD_JOIN_KEY,
    filter_delivered_photos,
    filter_publishable,
    get_keyed_photos,
)
from plumbline.operators.joins import attach_child_counts
from plumbline.operators.reconcile import align_by_key
from plumbline.operators.sets import union_feeds

SERVED_COLUMNS = ["listing_status", "price", "photo_count"]
REPAIR_ACTIONS = ("insert", "update", "delete")


def join_indexed_documents(
    facts: DataFrame, photos: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each publishable listing's expected values, latest indexed ``document_id`` and any repair ``action``."""
    publishable_df = filter_publishable(facts).select(
        *LISTING_KEY,
        "listingkeynumeric",
        upper("house_status").alias("listing_status"),
        col("listingprice").alias("price"),
    )
    expected_df = attach_child_counts(
        publishable_df,
        get_keyed_photos(filter_delivered_photos(photos)),
        CHILD_JOIN_KEY,
        "photo_count",
        LISTING_KEY,
    )
    served_df = get_latest_documents(documents, is_indexed()).select(
        *LISTING_KEY, "document_id", struct(*SERVED_COLUMNS).alias("served")
    )
    has_mismatch = any_of(
        ~col(name).eqNullSafe(col("served")[name]) for name in SERVED_COLUMNS
    )
    action = first_matching_label(
        {"insert": col("outcome") == "missing", "update": has_mismatch}
    )
    joined_df = align_by_key(expected_df, served_df, LISTING_KEY, surplus=False)
    return joined_df.select(
        *LISTING_KEY, "document_id", action.alias("action"), *SERVED_COLUMNS
    )


def build_repair_actions(joined_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the inserts and updates in the materialized ``joined_df``, plus deletes for unmatched indexed documents.

    Joining on ``document_id`` avoids skew from listings with many documents. Null ids are replaced with ``''``.
    """
    id_cols = [*LISTING_KEY, "document_id"]
    indexed_df = flatten_documents(documents).filter(is_indexed()).select(*id_cols)
    unmatched_df = indexed_df.join(
        joined_df.select("document_id"), "document_id", "left_anti"
    )
    actions = union_feeds(
        [
            joined_df.filter(col("action").isNotNull()),
            unmatched_df.withColumn("action", lit("delete")),
        ]
    )
    return actions.withColumns({name: null_to_blank(name) for name in id_cols})
