"""Test consistent-hash sharding against sequential key assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from plumbline.llm.queries import ring_shards
from plumbline.llm.sharding import (
    HashRing,
    assign_shards,
    shard_capacities,
    write_shards,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    plan,
    collect_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    make_prose,
    with_conflicting_columns,
)


def count_rows_per_shard(sharded_df) -> Counter:
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    assignments = collect_rows(sharded_df, "shard", "slot")
    row_counts = Counter(shard for shard, _ in assignments.elements())
    assert assignments == multiset(
        *(
            (shard, slot)
            for shard, n_rows in row_counts.items()
            for slot in range(n_rows)
        )
    )
    return row_counts


def keys(spark, n_rows: int):
    return spark.range(n_rows).toDF("doc_id")


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_overflow_goes_to_next_shard_on_ring_with_capacity(spark, slack):
    sharded_df = assign_shards(keys(spark, 1_003), 5, slack=slack, virtual_nodes=3)
    ring = HashRing(5, 3)
    remaining_capacity = shard_capacities(1_003, 5, slack)
    actual = [
        (ring.arc_of(key_hash), home_shard, shard)
        for key_hash, home_shard, shard in sharded_df.select(
            xxhash64("doc_id"), "home_shard", "shard"
        ).collect()
    ]
    expected = []
    for arc, _, _ in sorted(actual):
        shard = next(
            owner
            for owner in ring.owners[arc:] + ring.owners[:arc]
            if remaining_capacity[owner]
        )
        remaining_capacity[shard] -= 1
        expected.append((arc, ring.owners[arc], shard))
    assert multiset(*actual) == multiset(*expected)
    assert any(home_shard != shard for _, home_shard, shard in actual)
    assert max(count_rows_per_shard(sharded_df).values()) == (221 if slack else 201)


def test_adding_a_shard_reassigns_few_rows(spark):
    for slack, max_moved_fraction in ((0.0, 0.08), (0.25, 0)):
        before, after = (
            collect_ordered(assign_shards(keys(spark, 40_000), n, slack=slack), "shard")
            for n in (16, 17)
        )
        n_moved_to_existing = sum(
            old != new != 16 for old, new in zip(before, after, strict=True)
        )
        assert (
            n_moved_to_existing <= max_moved_fraction * 40_000
            and after.count(16) <= 1.25 * 40_000 / 17 + 1
        )


def test_assignment_is_independent_of_input_order(spark):
    shuffled_df = keys(spark, 2_000).repartition(7).sortWithinPartitions(desc("doc_id"))
    assert collect_rows(assign_shards(shuffled_df, 4)) == collect_rows(
        assign_shards(keys(spark, 2_000), 4)
    )


def test_hot_key_is_spread_across_shards_and_tasks(spark):
    skewed_df = spark.range(9_000).withColumn(
        "doc_id", when(col("id") >= 3_000, col("id"))
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "30"}):
        sharded_df = assign_shards(skewed_df, 9).withColumn(
            "task", spark_partition_id()
        )
        assert set(count_rows_per_shard(sharded_df).values()) == {1_000}
        assert (
            max(
                Counter(
                    task
                    for task, _ in collect_rows(sharded_df, "task", "slot").elements()
                ).values()
            )
            < 900
        )


def test_query_checksums_and_balances_edge_case_rows(spark, tmp_path):
    documents(
        spark, [*EDGE_CASE_TEXTS, "é" * 1_000_000, *[make_prose(5)] * 30]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result = ring_shards(spark, str(tmp_path))
    assert sorted(count_rows_per_shard(result).values()) == [2] * 9 + [3] * 7
    digests = collect_ordered(result, "size", "text_crc32", "law", "grown_shard")
    assert digests[0] == digests[1] == (1, 0, "rows", None)
    assert digests[3] == (2, 0x8CDC1683, "rows", None) and digests[8][0] == 2_000_001
    assert not any(
        node in plan(result)
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop", "SinglePartition")
    )


def test_handles_conflicting_columns_duplicate_keys_and_empty_input(spark):
    docs = with_conflicting_columns(
        frame(spark, "doc_id long", [(1,), (1,), (None,)]),
        "Shard",
        "row",
        "group",
        "count",
    )
    sharded_df = assign_shards(docs, 2)
    assert sharded_df.columns == [
        "doc_id",
        "row",
        "group",
        "count",
        "odd.name",
        "shard",
        "slot",
        "home_shard",
    ]
    assert count_rows_per_shard(sharded_df) == {0: 2, 1: 1}
    assert assign_shards(documents(spark, []), 2).count() == 0
    with pytest.raises(ValueError, match="positive"):
        assign_shards(docs, 0)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(keys(spark, 50), 2), str(tmp_path / "shards"), rows_per_file=10
    )
    partition_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1" / "part=2"))
    assert [row.slot for row in partition_df.collect()] == [20, 21, 22, 23, 24]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50
