"""Comparing tables by range digests returns their exact multiset difference while shuffling few rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import greatest, lit

from plumbline.operators.digests import compare_tables, mismatched_keys
from plumbline.operators.reconcile import reconcile_keys
from plumbline.plans.repairs import replica_row_diff
from plumbline.plans.tracking_checks import tracking_vs_stage_records
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    collect_rows,
    settings,
    max_shuffled_rows,
)
from tests.world import stage_row, tracking_row


def multiset_difference(left: Counter, right: Counter, side: str) -> Counter:
    return multiset(*((row, side, count) for row, count in (left - right).items()))


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_unmatched_rows_equal_multiset_differences(spark, session):
    rng = random.Random(1)
    source_rows = [
        (rng.randrange(300), *rng.choices([None, "", "a", "A", "a "], k=2))
        for _ in range(3_000)
    ]
    replica_rows = [
        *source_rows[25:],
        *source_rows[100:110],
        *((key, right, left) for key, left, right in source_rows[:20]),
    ]
    rng.shuffle(replica_rows)
    source_df, replica_df = (
        frame(spark, "key int, one string, other string", rows)
        for rows in (source_rows, replica_rows)
    )
    with settings(spark, session):
        comparison = compare_tables(
            source_df, replica_df.select("other", "key", "one"), summaries=16
        )
        source_counts = Counter(source_rows)
        replica_counts = Counter(replica_rows)
        assert collect_rows(comparison.unpaired) == multiset_difference(
            source_counts, replica_counts, "source"
        ) + multiset_difference(replica_counts, source_counts, "replica")
    assert comparison.cleared + comparison.compared == len(source_rows) + len(
        replica_rows
    )
    assert comparison.compared < 400


def test_distinguishes_rows_that_collide_under_naive_hashing(spark):
    schema = "`odd.name` int, row int, list array<int>, pair struct<a: int, b: int>, side map<string, int>"
    colliding_pairs = [
        ((1, None, None, None, None), (None, 1, None, None, None)),
        ((2, 2, [None, 1], None, None), (2, 2, [1], None, None)),
        ((3, 3, [], None, None), (3, 3, None, None, None)),
        ((4, 4, None, {"a": None, "b": None}, None), (4, 4, None, None, None)),
        (
            (5, 5, None, None, [("a", None), ("b", 1)]),
            (5, 5, None, None, [("a", 1), ("b", None)]),
        ),
    ]
    reordered_map_pair = (
        (6, 6, None, None, [("a", 1), ("b", 2)]),
        (6, 6, None, None, [("b", 2), ("a", 1)]),
    )
    source_df, replica_df = (
        frame(spark, schema, list(rows))
        for rows in zip(*colliding_pairs, reordered_map_pair)
    )
    assert compare_tables(source_df, replica_df).unpaired.count() == 2 * len(
        colliding_pairs
    )


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_shuffles_only_mismatched_ranges_despite_key_skew(spark, session):
    source_df = spark.range(300_000).withColumn("key", greatest("id", lit(100_000)))
    with settings(spark, session):
        comparison = compare_tables(
            source_df, source_df.filter("id % 10000 <> 7"), summaries=1_024
        )
        assert 30 <= max_shuffled_rows(comparison.unpaired, "row") < 1_000
        assert collect_rows(comparison.unpaired, "row.id") == multiset(
            *((row_id,) for row_id in range(7, 300_000, 10_000))
        )


def test_heavily_duplicated_row_does_not_add_digest_passes(spark, written):
    source_df = spark.range(90_000).select(greatest("id", lit(30_000)).alias("key"))
    comparison = compare_tables(source_df, source_df.union(source_df.limit(2)))
    assert collect_rows(comparison.unpaired) == multiset(((30_000,), "replica", 2))
    assert sum("rows" in df.columns for df in written) == 2


def test_rejects_tables_with_mismatched_schemas(spark):
    with pytest.raises(ValueError, match="differ in their columns"):
        compare_tables(spark.range(1), spark.range(1).selectExpr("int(id) AS id"))


def test_replica_diff_summarizes_by_key_and_writes_unmatched_rows(world, tmp_path):
    schema = "shop string, item int, price int"
    common_rows = [("a", 1, 5), ("a", 1, 5), ("b", 1, None)]
    source_df = frame(
        world.spark,
        schema,
        [*common_rows, ("a", 1, 5), (None, None, 1), ("c", 2, None), ("c", 2, 3)],
    )
    replica_df = frame(
        world.spark,
        schema,
        [*common_rows, ("", None, 1), ("c", 2, 0), ("c", 2, 3), *[("d", 1, 1)] * 2],
    )
    replica_df.write.parquet(str(tmp_path / "replica"))
    diff_df = world.run(
        replica_row_diff,
        source=source_df,
        replica=str(tmp_path / "replica"),
        keys=["shop", "item"],
    )
    assert collect_rows(diff_df) == multiset(
        ("a", 1, 3, 2, 1, 0, "missing"),
        ("", None, 1, 1, 1, 1, "changed"),
        ("c", 2, 2, 2, 1, 1, "changed"),
        ("d", 1, 0, 2, 0, 2, "surplus"),
    )
    assert (("d", 1, 1), 2, "replica") in collect_rows(
        world.output(replica_row_diff, "unpaired")
    )
    verdict = world.verdict(replica_row_diff)
    assert (verdict["passed"], verdict["cleared"], verdict["compared"]) == (
        False,
        4,
        11,
    )

    assert (
        collect_rows(
            world.run(
                replica_row_diff,
                source=source_df,
                replica=source_df.repartition(3),
                keys=["shop"],
            )
        )
        == multiset()
    )
    verdict = world.verdict(replica_row_diff)
    assert (verdict["passed"], verdict["cleared"], verdict["compared"]) == (True, 14, 0)


def test_mismatched_keys_agrees_with_full_reconciliation(spark):
    def make_keys(start, end):
        return spark.range(start, end).selectExpr(
            "nullif(id % 3, 0) AS shop", "nullif(id, 1) AS item", "rand() AS x"
        )

    source_df = make_keys(0, 100_000).union(make_keys(0, 20))
    target_df = make_keys(10, 100_005).union(make_keys(1, 2))
    mismatched_df, reconciled_df = (
        compare(source_df, target_df, ["shop", "item"])
        for compare in (mismatched_keys, reconcile_keys)
    )
    assert collect_rows(mismatched_df) == collect_rows(
        reconciled_df.filter("outcome <> 'matched'").drop("target_rows")
    )
    assert (
        mismatched_df.count() == 14 and max_shuffled_rows(mismatched_df, "row") < 1_000
    )


def test_reports_mismatches_between_tracking_timestamps_and_stage_records(world):
    world.add("metadata_tracking", *map(tracking_row, ("fine", "fine", "lost", "")))
    world.add("metadata_tracking", tracking_row("new", normalizer_timestamp=None))
    world.add(
        "stage_records",
        *(
            stage_row(listing_id, "mapped")
            for listing_id in ("fine", "lost", "new", "new")
        ),
    )
    world.add(
        "stage_records",
        *(stage_row(listing_id, "normalized") for listing_id in ("fine", "new")),
        stage_row("x", "staging"),
    )
    assert collect_rows(world.run(tracking_vs_stage_records)) == multiset(
        ("oak", "lost", "normalized", "missing"),
        ("oak", "new", "normalized", "surplus"),
    )
    assert world.verdict(tracking_vs_stage_records)["checked"] == 7
