"""Check the pricing model's coverage of live listings and the plausibility of its predictions.

``lookback`` limits a job to documents created at or after ``as_of - lookback``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from plumbline.functions.logic import all_matching_labels
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.market import MIN_PRICE
from plumbline.listings.predictions import (
    get_prediction_candidates,
    join_predictions,
    get_predicted_listings,
    validate_prediction_curves,
    with_prediction_state,
)
from plumbline.listings.pricing import FEATURES, estimate_prices, fit_price_model
from plumbline.listings.serving import (
    CREATED_LOOKBACK,
    is_predictable,
    flatten_documents,
)
from plumbline.listings.warehouse import filter_publishable
from plumbline.operators.ranking import top_n
from plumbline.operators.summaries import count_where
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.storage import mark_committed, next_version

# The baseline is useful if its error is at most this fraction of the error from always predicting the median price.
_USEFUL_ERROR_RATIO = 0.6


def prediction_coverage(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = CREATED_LOOKBACK,
    threshold: float = 0.7,
) -> DataFrame:
    """Check that the fraction of recent active documents with a prediction is at least ``threshold``.

    Coverage is 0 if there are no recent active documents. Writes the one-row result to ``summary``.
    """
    run = Run(spark, data_dir, options, "prediction_coverage")
    active_df = flatten_documents(run.table("serving_listings")).filter(
        is_predictable(run.as_of - lookback)
    )
    return run.summarize(
        count_where(
            active_df,
            [],
            {"active": lit(True), "predicted": col("has_offer_prediction")},
        )
        .withColumn("coverage", coalesce(try_divide("predicted", "active"), lit(0.0)))
        .withColumn("passed", col("coverage") >= threshold),
        "active",
    )


def _load_listing_predictions(run: Run, lookback: timedelta) -> DataFrame:
    listings_df = get_predicted_listings(
        run.table("serving_listings"), run.as_of - lookback
    )
    return join_predictions(listings_df, run.table("offer_predictions"))


def prediction_value_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = CREATED_LOOKBACK,
) -> DataFrame:
    """Compute the rates of implausible prices and curves that are not strictly increasing for live listings.

    Passes only if at least one prediction was checked and all are valid. Writes invalid predictions to
    ``findings``, documents with an invalid id or price to ``broken_documents``, and the one-row
    result to ``summary``.
    """
    run = Run(spark, data_dir, options, "prediction_value_check")
    candidates_df = get_prediction_candidates(
        run.table("serving_listings"), run.as_of - lookback
    )
    invalid_df = candidates_df.filter(col("fault").isNotNull())
    run.write(
        "broken_documents",
        invalid_df.select("document_id", *LISTING_KEY, "external_id", "price", "fault"),
    )

    predictions_df = run.materialize(_load_listing_predictions(run, lookback))
    fault_flags = {"ratio": col("ratio_fault"), "curve": col("curve_fault")}
    run.write(
        "findings",
        predictions_df.withColumn("fault", explode(all_matching_labels(fault_flags))),
    )
    counts_df = count_where(
        predictions_df,
        [],
        {"checked": lit(True)}
        | {f"{kind}_faults": flag for kind, flag in fault_flags.items()},
    )
    fault_rates = {
        f"{kind}_fault_rate": try_divide(f"{kind}_faults", "checked")
        for kind in fault_flags
    }
    passed = (col("checked") > 0) & (col("ratio_faults") + col("curve_faults") == 0)
    return run.summarize(
        counts_df.withColumns(fault_rates | {"passed": passed}), "checked"
    )


def prediction_ratio_outliers(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = CREATED_LOOKBACK,
) -> DataFrame:
    """List the predictions for live listings that deviate from the asking price by more than 15%."""
    run = Run(spark, data_dir, options, "prediction_ratio_outliers")
    price_cols = ["asked_price", "predicted_price", "ratio"]
    outliers_df = _load_listing_predictions(run, lookback).filter(col("ratio_fault"))
    return outliers_df.select(
        "prediction_id", "external_id", *price_cols, "address", "updated_at"
    )


def prediction_curve_faults(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List all predictions whose offer amounts or win probabilities are not strictly increasing."""
    run = Run(spark, data_dir, options, "prediction_curve_faults")
    return (
        validate_prediction_curves(run.table("offer_predictions"))
        .filter(col("curve_fault"))
        .select(
            "prediction_id",
            "external_id",
            "amount_faults",
            "probability_faults",
            "first_fault",
        )
    )


def prediction_link_faults(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = CREATED_LOOKBACK,
) -> DataFrame:
    """List the live documents flagged as having a prediction that cannot be joined to one, with the reason."""
    run = Run(spark, data_dir, options, "prediction_link_faults")
    candidates_df = get_prediction_candidates(
        run.table("serving_listings"), run.as_of - lookback
    )
    fault = coalesce("fault", when(col("priced").isNull(), "no_prediction"))
    return (
        with_prediction_state(candidates_df, run.table("offer_predictions"))
        .select(
            "document_id", "listing_id", "external_id", "price", fault.alias("fault")
        )
        .filter(col("fault").isNotNull())
    )


def newest_predicted_listings(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = CREATED_LOOKBACK,
    count: int = 20_000,
) -> DataFrame:
    """Select the ``count`` most recently created live listings that have a prediction."""
    run = Run(spark, data_dir, options, "newest_predicted_listings")
    listings_df = get_predicted_listings(
        run.table("serving_listings"), run.as_of - lookback
    )
    sort_order = [desc("created_at"), asc("external_id")]
    return top_n(
        listings_df.select("external_id", "document_id", "created_at", "price"),
        sort_order,
        count,
    )


def asking_price_baseline(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate each publishable home's price from its features, as a baseline for cross-checking outliers.

    Listings whose id ends in 0 or 5 form the holdout set. Writes ``homes`` (with features), ``model`` and
    ``estimates``. The verdict records the median holdout error of both the model and a naive predictor that
    always returns the median price. If the training set is empty, estimates default to ``MIN_PRICE``.
    """
    run = Run(spark, data_dir, options, "asking_price_baseline")
    price = col("listingprice")
    is_holdout = col("held_out")
    homes_df = run.write(
        "homes",
        filter_publishable(run.table("fact_listings"))
        .filter((price >= MIN_PRICE) & (col("sqft") > 0))
        .select(
            *LISTING_KEY,
            col("listing_id").rlike(r"[05]\z").alias("held_out"),
            price,
            *FEATURES,
        ),
    )
    train_df = homes_df.filter(~is_holdout)
    median_price = train_df.agg(percentile_approx(price.cast("double"), 0.5)).first()[0]
    if median_price is None:
        scored_df = homes_df.withColumn("estimated_price", lit(float(MIN_PRICE)))
    else:
        model = fit_price_model(train_df)
        model_path = next_version(spark, run.path("model"))
        model.save(model_path)
        mark_committed(spark, model_path)
        scored_df = estimate_prices(homes_df, model)
    estimates_df = run.write("estimates", scored_df.drop(*FEATURES))

    model_error, naive_error = (
        percentile_approx(F.abs(prediction / price.cast("double") - 1), 0.5)
        for prediction in (col("estimated_price"), lit(median_price).cast("double"))
    )
    passed = model_error <= _USEFUL_ERROR_RATIO * naive_error
    run.conclude(
        estimates_df.filter(is_holdout),
        passed,
        held_out_error=model_error,
        naive_error=naive_error,
    )
    return estimates_df
