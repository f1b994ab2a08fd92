"""Tests for per-key deduplication, ranking and row numbering."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc

from plumbline.operators.ranking import (
    earliest_per_key,
    latest_per_key,
    number_rows,
    top_n,
    top_n_per_group,
)
from plumbline.operators.sets import merge_by_precedence, order_versions
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    plan,
    collect_rows,
    settings,
)


def test_null_timestamps_rank_last_for_latest_and_earliest(spark):
    versions_df = frame(
        spark,
        "key string, at int, seq int",
        [("a", None, 9), ("a", 1, 1), ("a", 2, None), ("a", 2, 1)],
    )
    assert collect_rows(
        latest_per_key(versions_df, ["key"], ["at", "seq"])
    ) == multiset(("a", 2, 1))
    assert collect_rows(
        earliest_per_key(versions_df, ["key"], ["at", "seq"])
    ) == multiset(("a", 1, 1))


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    versions_df = spark.range(100).withColumn("key", col("id") % 3)
    latest_df = latest_per_key(versions_df, ["key"], ["id"]).filter(col("id") > 5)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan(latest_df)
    )


@pytest.mark.parametrize("ranges", [1, 3, 17])
def test_row_numbers_and_lag_values_continue_across_range_partitions(spark, ranges):
    rng = random.Random(ranges)
    keys = rng.choices(["hot", None, *"abcdefgh"], [40, 15, *[1] * 8], k=200)
    data = [
        (key, timestamp, rng.choice([None, 1, 2, 3]))
        for timestamp, key in enumerate(keys)
    ]
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        previous_value = None
        for row_number, row in enumerate(group, 1):
            expected.append((*row, row_number, previous_value))
            previous_value = row[2]

    df = frame(spark, "key string, at int, value int", data)
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": str(ranges)}
    ):
        assert collect_rows(
            number_rows(df, ["key"], [desc("at")], "n", {"before": "value"})
        ) == multiset(*expected)


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_n_per_group_above_and_below_group_limit_threshold(spark, threshold):
    scores_df = frame(
        spark, "team string, score int", [("a", 1), ("a", 3), ("a", 2), ("b", 7)]
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = top_n_per_group(scores_df, ["team"], [desc("score")], 2, "place")
        assert collect_rows(top_df) == multiset(("a", 3, 1), ("a", 2, 2), ("b", 7, 1))


def test_top_n_avoids_global_sort(spark):
    top_df = top_n(spark.range(1_000), [desc("id")], 2)
    assert collect_rows(top_df) == multiset((999,), (998,))
    assert "TakeOrderedAndProject" in plan(top_df)


def test_merge_overwrites_entire_record_from_later_dataframe(spark):
    first_df = frame(
        spark, "key string, at int, value int", [("a", 1, 1), ("b", 8, 2), ("b", 9, 3)]
    )
    second_df = frame(
        spark, "key string, at int, value int", [("b", 1, None), ("c", 1, 4)]
    )
    expected = multiset(("a", 1, 1, 1), ("b", 1, None, 3), ("c", 1, 4, 1))
    assert (
        collect_rows(merge_by_precedence([first_df, second_df], ["key"], ["at"]))
        == expected
    )
    existing_df = merge_by_precedence([first_df], ["key"], ["at"])
    assert (
        collect_rows(merge_by_precedence([existing_df, second_df], ["key"], ["at"]))
        == expected
    )


def test_order_versions_counts_duplicates_and_sorts_nulls_last(spark):
    versions_df = frame(
        spark, "key string, at int", [("a", None), ("a", 2), ("a", 1), ("a", 2)]
    )
    assert collect_rows(order_versions(versions_df, ["key"], ["at"])) == multiset(
        ("a", 1, 1, 1), ("a", 2, 2, 2), ("a", None, 1, 3)
    )
