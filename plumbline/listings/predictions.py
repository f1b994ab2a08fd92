"""Validate pricing model output: predicted prices and curves of offer amounts with win probabilities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, try_divide

from plumbline.functions.logic import is_not_true, first_matching_label, is_true
from plumbline.functions.records import find_non_increasing
from plumbline.functions.text import is_empty
from plumbline.listings.serving import RECENCY_ORDER, is_predicted, flatten_documents
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import latest_per_key

# Inclusive bounds for a plausible ratio of predicted price to asking price.
MIN_RATIO, MAX_RATIO = 0.85, 1.15

# Exclusive lower bounds for a curve's first amount and win probability (in percent).
AMOUNT_FLOOR, PROBABILITY_FLOOR = 0, 90


def get_prediction_candidates(
    documents: DataFrame, created_since: datetime
) -> DataFrame:
    """The recent live documents that claim a prediction; ``fault`` says why one cannot be checked."""
    failure_reason = first_matching_label(
        {
            "no_listing_id": is_empty("listing_id"),
            "no_external_id": is_empty("external_id"),
            "no_price": is_not_true(col("price") != 0),
        }
    )
    return (
        flatten_documents(documents)
        .filter(is_predicted(created_since))
        .withColumn("fault", failure_reason)
    )


def get_predicted_listings(documents: DataFrame, created_since: datetime) -> DataFrame:
    """Return the latest valid document from :func:`get_prediction_candidates` per ``external_id``."""
    valid_documents = get_prediction_candidates(documents, created_since).filter(
        col("fault").isNull()
    )
    return latest_per_key(valid_documents, ["external_id"], RECENCY_ORDER)


def with_prediction_state(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``priced`` to flattened documents: whether any matching prediction has a price, or null if unmatched."""
    states = predictions.groupBy("external_id").agg(
        (count("price_prediction.price") > 0).alias("priced")
    )
    return lookup(
        documents, states, ["external_id"], spread_by=["document_id", "listing_id"]
    )


def validate_prediction_curves(predictions: DataFrame) -> DataFrame:
    """Add ``amount_faults``, ``probability_faults``, ``first_fault`` and ``curve_fault``.

    Both series must start above their lower bound and be strictly increasing. Null points are
    skipped, and a null or empty curve passes.
    """
    amount_violations = col("_amounts")
    probability_violations = col("_chances")
    first_violation = least(amount_violations["first"], probability_violations["first"])
    return (
        predictions.withColumns(
            {
                "_amounts": find_non_increasing("predictions.amount", AMOUNT_FLOOR),
                "_chances": find_non_increasing(
                    "predictions.probability", PROBABILITY_FLOOR
                ),
            }
        )
        .withColumns(
            {
                "amount_faults": amount_violations["count"],
                "probability_faults": probability_violations["count"],
                "first_fault": first_violation,
                "curve_fault": first_violation.isNotNull(),
            }
        )
        .drop("_amounts", "_chances")
    )


def join_predictions(listings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join predictions to listings from :func:`get_predicted_listings` and validate each pair.

    ``ratio`` is predicted price divided by asking price, rounded half up to three decimals. ``ratio_fault``
    is true if the ratio is outside the plausible range; predictions without a price are not flagged.
    """
    asking_prices = listings.select(
        "external_id",
        "provider",
        "listing_id",
        col("price").alias("asked_price"),
        col("address1").alias("address"),
    )
    validated_predictions = validate_prediction_curves(predictions).select(
        "prediction_id",
        "external_id",
        col("price_prediction.price").alias("predicted_price"),
        "updated_at",
        "curve_fault",
    )
    return (
        lookup(
            validated_predictions,
            asking_prices,
            ["external_id"],
            "inner",
            spread_by=["prediction_id"],
        )
        .withColumn("ratio", F.round(try_divide("predicted_price", "asked_price"), 3))
        .withColumn("ratio_fault", is_true(~col("ratio").between(MIN_RATIO, MAX_RATIO)))
    )


def is_price_missing() -> Column:
    """Return whether the predicted price is null or non-positive."""
    return is_not_true(col("price_prediction.price") > 0)
