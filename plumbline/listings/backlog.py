"""Measure how long the warehouse lags the feeds, as a series of daily runs would have observed it."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    greatest,
    lag,
    lead,
    lit,
    unix_micros,
    when,
)

from plumbline.functions.logic import is_not_true
from plumbline.functions.times import to_epoch_seconds
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.operators.sets import union_feeds

_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = timedelta(days=1) // _MICROSECOND


def find_backlog_periods(
    changes_df: DataFrame,
    facts_df: DataFrame,
    first_day: date,
    last_day: date,
    grace_period: timedelta,
) -> DataFrame:
    """Return one row per listing and period of consecutive midnight runs in which the warehouse was behind.

    A run sees the changes that landed, and the fact rows that were written, before it. A listing is behind
    if no such fact row reflects its latest change that is at least ``grace_period`` old. Each period has a
    ``first_day``, a number of ``runs``, a ``resolved_day`` if it ended, and a ``reason``: stale, or
    not_in_warehouse if its first run saw no fact row at all.

    Each input row is assigned to the first run that sees it instead of being duplicated per run, so the cost
    is largely independent of the number of days. Each window partition holds at most one row per day.
    """
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    n_runs = (last_day - first_day).days + 1
    start_micros = (
        to_epoch_seconds(datetime.combine(first_day, time(), UTC)) * 1_000_000
    )

    def to_run_index(micros: Column) -> Column:
        days = call_function(
            "div", micros - start_micros + (_MICROS_PER_DAY - 1), lit(_MICROS_PER_DAY)
        )
        return greatest(days, lit(0)).cast("int").alias("run")

    due_micros = greatest(
        unix_micros("landed_at") + 1,
        unix_micros("modified_at") + grace_period // _MICROSECOND,
    )
    due_df = changes_df.dropna(subset="modified_at").select(
        *LISTING_KEY, to_run_index(due_micros), "modified_at"
    )
    loaded_df = (
        filter_keyed_rows(facts_df, "mlsid")
        .dropna(subset="dw_update_time")
        .select(
            *LISTING_KEY,
            to_run_index(unix_micros("dw_update_time") + 1),
            "modificationtimestamp",
            "dw_update_time",
        )
    )

    timestamp_cols = ["modified_at", "modificationtimestamp", "dw_update_time"]
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("run")
    is_behind = col("modified_at").isNotNull() & is_not_true(
        col("modificationtimestamp") >= col("modified_at")
    )
    return (
        union_feeds([due_df, loaded_df])
        .filter(col("run") < n_runs)
        .groupBy(*LISTING_KEY, "run")
        .agg(*[F.max(name).alias(name) for name in timestamp_cols])
        .withColumns(
            {name: F.max(name).over(listing_window) for name in timestamp_cols}
        )
        .withColumn(
            "turns", is_behind != lag(is_behind, default=False).over(listing_window)
        )
        .filter("turns")
        .withColumn("next_turn", lead("run").over(listing_window))
        .filter(is_behind)
        .select(
            *LISTING_KEY,
            date_add(lit(first_day), "run").alias("first_day"),
            (coalesce("next_turn", lit(n_runs)) - col("run")).alias("runs"),
            date_add(lit(first_day), "next_turn").alias("resolved_day"),
            when(col("dw_update_time").isNull(), "not_in_warehouse")
            .otherwise("stale")
            .alias("reason"),
        )
    )
