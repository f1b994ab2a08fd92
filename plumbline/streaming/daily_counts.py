"""Daily data quality counts for raw files and predictions, updated incrementally as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from plumbline.functions.logic import all_matching_labels
from plumbline.functions.times import from_epoch_seconds, to_utc_date
from plumbline.listings.predictions import is_price_missing, validate_prediction_curves
from plumbline.operators.summaries import count_where
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.envelopes import (
    GATES,
    parse_envelope_records,
    filter_production_raw_files,
)
from plumbline.sources.sinks import read_current_version
from plumbline.streaming.queries import (
    append_to,
    stream_appended_rows,
    write_running_totals,
    run_queries,
)


def stream_landing_validation(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate raw files as they land and maintain ``daily_counts`` per provider and outcome.

    One query parses each file once and appends to ``records``. The ``disposition=quarantined``
    partition holds unreadable files, with ``reject_reason``, and rejected envelopes, with the failed
    validation check and ``broken_fields``. A second query aggregates the output of the first.
    """
    run = Run(spark, data_dir, options, "stream_landing_validation")
    files = filter_production_raw_files(run.stream("landed_files", files_per_batch))
    outcome = col("outcome")
    records = parse_envelope_records(
        files, run.table("providers"), gated=True
    ).withColumn(
        "disposition", when(outcome == "accepted", "accepted").otherwise("quarantined")
    )
    counts_path = run.path("daily_counts")
    records_path = run.path("records")
    committed_records = stream_appended_rows(records, records_path)
    counts = count_where(
        committed_records.filter(outcome.isNotNull()).fillna({"provider": ""}),
        ["provider", "landed_day"],
        {
            name: outcome == name
            for name in ("accepted", *(f"rejected_{check}" for check in GATES))
        },
    )
    writers = {
        "records": append_to(records, records_path, "disposition"),
        "daily_counts": write_running_totals(counts, counts_path),
    }
    run_queries(run, writers, every)
    return read_current_version(spark, counts_path, counts.schema)


def stream_prediction_faults(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the pricing model's output and maintain counts and rates of invalid predictions in ``daily_counts``.

    A prediction is invalid if it has no positive price or its curve is not increasing. Invalid and undated
    predictions are appended to ``faulty_predictions``; undated ones are excluded from the daily counts.
    """
    run = Run(spark, data_dir, options, "stream_prediction_faults")
    predictions = validate_prediction_curves(
        run.stream("offer_predictions", files_per_batch)
    ).select(
        "prediction_id",
        "external_id",
        to_utc_date(from_epoch_seconds("updated_at")).alias("updated_day"),
        is_price_missing().alias("no_price"),
        "curve_fault",
    )
    undated = col("updated_day").isNull()
    no_price = col("no_price")
    invalid_curve = col("curve_fault")
    reasons = all_matching_labels(
        {"undated": undated, "no_price": no_price, "curve": invalid_curve}
    )
    invalid_predictions = predictions.filter(undated | no_price | invalid_curve).select(
        "prediction_id", "external_id", "updated_day", reasons.alias("reasons")
    )
    counts = (
        predictions.filter(~undated)
        .groupBy("updated_day")
        .agg(
            count("*").alias("checked"),
            count_if(no_price).alias("no_price"),
            count_if(invalid_curve).alias("curve_faults"),
            (count_if(no_price | invalid_curve) / count("*")).alias("fault_rate"),
        )
    )
    writers = {
        "faulty_predictions": append_to(
            invalid_predictions, run.path("faulty_predictions")
        ),
        "daily_counts": write_running_totals(counts, run.path("daily_counts")),
    }
    run_queries(run, writers, every)
    return read_current_version(spark, run.path("daily_counts"), counts.schema)
