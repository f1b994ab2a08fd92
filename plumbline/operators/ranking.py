"""First, last and top rows per key, and row numbers for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from plumbline.functions.logic import ColumnOrName
from plumbline.storage import ScratchSpace

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# Identifies a group's segment within one range partition. The keys are a struct to make the join null-safe.
_RANGE_GROUP_KEYS = ["_range", "_group"]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle: each input task emits one
    row per key, so hot keys are reduced before the shuffle. Unlike ``max_by`` over a struct, columns
    that the caller never reads are still pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order_by])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, sorting by ``order_by`` ascending with nulls last."""
    return first_per_key(df, keys, [asc_nulls_last(name) for name in order_by])


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows overall. Each task keeps its local top ``n``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``output_col``.

    Up to Spark's window group limit threshold, each input task emits only its local top ``n`` per
    group. Above it Spark would sort a whole group in one task, so :func:`number_rows` is used.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        ranked = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = number_rows(df, keys, order_by, output_col)
    return ranked.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    lag_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``row_number`` and ``lag`` per group without requiring a group to fit in one task.

    ``output_col`` numbers each group's rows from 1 by ``order_by``, which must have no ties.
    ``lag_cols`` maps new column names to the source columns to lag by one row.
    Null keys form a group.

    The rows are range partitioned by key and sort order, then materialized, because the boundaries
    are sampled and must not change on a retry. Each partition is numbered independently. One that
    continues a group then receives that group's preceding row count and last values. Only a partition's
    first group can be a continuation, so this carryover has at most one row per partition and is broadcast.
    """
    lag_cols = dict(lag_cols or {})
    partitioned = ScratchSpace(df.sparkSession, "ranges").materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    segment_window = Window.partitionBy("_range", *keys).orderBy("_place")
    numbered = partitioned.withColumns(
        {"_number": F.row_number().over(segment_window)}
        | {
            lag_col: lag(source_col).over(segment_window)
            for lag_col, source_col in lag_cols.items()
        }
    ).withColumn("_group", struct(*keys))
    carryover = _compute_range_carryover(
        partitioned.withColumn("_group", struct(*keys)), lag_cols
    )

    is_segment_start = col("_number") == 1
    return numbered.join(broadcast(carryover), _RANGE_GROUP_KEYS, "left").select(
        *df.columns,
        (col("_number") + coalesce("_before", lit(0))).alias(output_col),
        *[
            when(is_segment_start, col(f"_last_{lag_col}"))
            .otherwise(col(lag_col))
            .alias(lag_col)
            for lag_col in lag_cols
        ],
    )


def _compute_range_carryover(
    partitioned: DataFrame, lag_cols: Mapping[str, str]
) -> DataFrame:
    """Return the row offset and lag values for each segment that continues a group from an earlier partition.

    Only a partition's first and last groups can span partitions, so the rest are not counted.
    """
    boundary_groups = partitioned.groupBy("_range").agg(
        array(F.min("_group"), F.max("_group")).alias("_group")
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    return (
        partitioned.join(
            broadcast(boundary_groups.withColumn("_group", explode("_group"))),
            _RANGE_GROUP_KEYS,
            "left_semi",
        )
        .groupBy(*_RANGE_GROUP_KEYS)
        .agg(
            count("*").alias("_rows"),
            *[
                max_by(source_col, "_place").alias(lag_col)
                for lag_col, source_col in lag_cols.items()
            ],
        )
        .select(
            *_RANGE_GROUP_KEYS,
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_before"),
            *[
                lag(lag_col).over(group_window).alias(f"_last_{lag_col}")
                for lag_col in lag_cols
            ],
        )
        .filter(col("_before") > 0)
    )
