"""Tests for splitting large groups into buckets and assigning ranks across those buckets."""

from typing import NamedTuple

from plumbline.llm.allotment import allocate_by_rank, compute_buckets_per_group
from tests.helpers import multiset, collect_rows, settings


class Line(NamedTuple):
    group: int
    first: int
    count: int


def test_bucket_size_and_count_are_bounded():
    group_sizes = {0: 10**11} | dict.fromkeys(range(1, 2001), 10**8) | {-1: 1}
    n_buckets = compute_buckets_per_group(group_sizes, tasks=10_000)
    assert (
        max(group_sizes[group] / n_buckets[group] for group in group_sizes)
        <= sum(group_sizes.values()) / 10_000 / 32
    )
    assert (
        sum(n_buckets.values()) <= 32 * 10_000 + len(group_sizes) and n_buckets[-1] == 1
    )


def test_skewed_group_has_contiguous_ranks_and_balanced_partitions(spark):
    skewed_df = spark.range(12_000).selectExpr(
        "IF(id < 11000, 0, 1) AS group", "xxhash64(id) AS ticket"
    )
    allocations = [Line(0, 0, 7_000), Line(0, 7_000, 4_000), Line(1, 0, 1_000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        allocated_df = allocate_by_rank(skewed_df, allocations, Line._fields)
        partition_sizes = (
            allocated_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert collect_rows(allocated_df.select("group", "first", "turn")) == multiset(
            *(
                (group, first, offset)
                for group, first, count in allocations
                for offset in range(count)
            )
        )
    assert (
        len(partition_sizes) == 8
        and max(size for _, size in partition_sizes) < 1.5 * 12_000 / 8
    )
