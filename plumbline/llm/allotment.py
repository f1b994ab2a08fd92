"""Allocate the rows of large groups according to a small plan, using native Spark operators."""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
)

# Buckets are hash-partitioned across tasks, so each task needs many of them to balance the load.
_BUCKETS_PER_TASK = 32


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call; ``F.lit`` makes one call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_integer_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of integers that can be read without a Python worker."""
    exploded_df = spark.range(0, 1, 1, 1).select(
        explode(nested_literal(rows, "array<array<long>>")).alias("row")
    )
    return exploded_df.select(
        *[col("row")[index].alias(name) for index, name in enumerate(columns)]
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_buckets_per_group(
    group_sizes: Mapping[int, int], tasks: int
) -> dict[int, int]:
    """Return the bucket count for each group, so that every bucket is a small fraction of a task's load."""
    total = sum(group_sizes.values())
    return {
        group: math.ceil(size * tasks * _BUCKETS_PER_TASK / total)
        for group, size in group_sizes.items()
        if size
    }


def allocate_by_rank(
    rows: DataFrame, plan: Sequence[NamedTuple], plan_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the ``plan`` entry that covers its rank within its group.

    ``rows`` has a ``group`` and a uniformly distributed ``ticket`` hash that orders the group. It is
    read twice, so it must be deterministic. Each ``plan`` entry has the fields in ``plan_cols`` and
    covers ``count`` ranks of its ``group``, starting at ``first``. The plan is broadcast, so its size
    must not depend on the number of rows. The result has the columns of both, plus ``turn``: the
    row's zero-based offset within its plan entry.

    Each group is bucketed by ``ticket`` (the ``lane`` column), with more buckets for larger groups.
    Rows are ranked per bucket and offset by the total size of the preceding buckets, so they are
    shuffled once and no task holds a whole group. The offsets are broadcast: there is one per group
    and a few dozen per shuffle partition.
    """
    spark = rows.sparkSession
    bucket_key = ["group", "lane"]
    group_sizes = Counter()
    for entry in plan:
        group_sizes[entry.group] += entry.count
    bucket_counts = create_integer_df(
        spark,
        list(
            compute_buckets_per_group(group_sizes, get_shuffle_partitions(rows)).items()
        ),
        ["group", "lanes"],
    )
    bucketed_df = rows.join(broadcast(bucket_counts), "group").withColumn(
        "lane", pmod("ticket", "lanes")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed_df.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, preceding_count.alias("lane_start"))
    )
    numbered_df = bucketed_df.withColumn(
        "rank", row_number().over(Window.partitionBy(*bucket_key).orderBy("ticket")) - 1
    )
    ranked_df = numbered_df.join(broadcast(bucket_offsets), bucket_key).withColumn(
        "rank", col("lane_start") + col("rank")
    )
    offset = col("rank") - col("first")
    plan_df = broadcast(create_integer_df(spark, plan, plan_cols))
    return (
        ranked_df.join(plan_df, "group")
        .filter((offset >= 0) & (offset < col("count")))
        .withColumn("turn", offset)
    )


def flatten_row_struct(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    field_cols = [col("row")[name].alias(name) for name in field_names]
    return rows.select(
        *field_cols, *[value.alias(name) for name, value in extra_cols.items()]
    )
