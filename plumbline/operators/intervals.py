"""Calendar slices and interval containment, both without a range join."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_millis,
    trunc,
    when,
)

from plumbline.functions.logic import ColumnOrName
from plumbline.functions.times import (
    as_utc,
    in_window,
    date_to_epoch_millis,
    to_utc_date,
)


def month_slices(start: datetime, end: datetime) -> list[tuple[datetime, datetime]]:
    """Split a time range at UTC month boundaries into contiguous, non-overlapping half-open slices."""
    start, end = as_utc(start), as_utc(end)
    if start >= end:
        raise ValueError(f"the range from {start} to {end} is empty")
    slices = []
    while start < end:
        next_month = datetime(
            start.year + start.month // 12, start.month % 12 + 1, 1, tzinfo=UTC
        )
        slices.append((start, min(next_month, end)))
        start = next_month
    return slices


def with_month_slices(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Explode each row into one per slice from :func:`month_slices`, adding ``slice_start`` and ``slice_end``."""
    slices = [
        struct(lit(lower).alias("slice_start"), lit(upper).alias("slice_end"))
        for lower, upper in month_slices(start, end)
    ]
    return df.select("*", inline(array(*slices)))


def slice_start(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return the start of the month slice containing ``timestamp``, or null if it is out of range."""
    month_start = timestamp_millis(
        date_to_epoch_millis(trunc(to_utc_date(timestamp), "month"))
    )
    return when(
        in_window(timestamp, start, end, "left"),
        greatest(month_start, lit(as_utc(start))),
    )


def uncovered_points(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], bin_size: int
) -> DataFrame:
    """Return the distinct points not covered by any interval with the same key.

    Points have an integer column ``at``; intervals run from ``low`` to ``high`` inclusive.
    Positions are grouped into bins of ``bin_size``, ideally about the length of an interval. A window
    over each key and bin tracks the running maximum of interval ends. Points are never joined to
    intervals, and a window partition has at most ``bin_size`` rows regardless of key skew.
    """
    low = col("low")
    high = col("high")
    at = col("at")

    def bin_index(position: Column) -> Column:
        return floor(position / bin_size)

    interval_starts = (
        intervals.filter(low <= high)
        .withColumn("_cell", explode(sequence(bin_index(low), bin_index(high))))
        .select(*keys, greatest(low, col("_cell") * bin_size).alias("at"), "high")
    )
    positions = (
        points.select(*keys, at)
        .unionByName(interval_starts, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(F.max(high).alias("_reach"), bool_or(high.isNull()).alias("_is_point"))
    )
    running_max_end = F.max("_reach").over(
        Window.partitionBy(*keys, bin_index(at)).orderBy(at)
    )
    return (
        positions.withColumn("_reach", running_max_end)
        .filter(col("_is_point") & (col("_reach").isNull() | (col("_reach") < at)))
        .select(*keys, at)
    )
