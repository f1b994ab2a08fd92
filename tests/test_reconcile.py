"""Tests for source-to-target reconciliation and the resulting verdicts."""

import json
import random

import pytest
from pyspark.sql.functions import col, expr, from_json, lit, when
from pyspark.sql.types import StructType

from plumbline.operators.reconcile import (
    classify_count_drift,
    reconcile_child_counts,
    reconcile_fields,
    reconcile_keys,
    reconcile_multisets,
    reconcile_rows,
)
from plumbline.operators.sets import keys_except, keys_intersect
from plumbline.operators.summaries import (
    GateThresholds,
    misalignment_gate,
    reconcile_verdict,
    rollup_findings,
)
from plumbline.operators.validation import validate_contract
from plumbline.sources.schemas import PROVIDERS
from tests.helpers import multiset, evaluate, frame, collect_rows


def keys(spark, values):
    return frame(spark, "key string", [(value,) for value in values])


def test_mask_applies_only_to_missing_keys(spark):
    result_df = reconcile_keys(
        keys(spark, "abc"), keys(spark, "aad"), ["key"], keys(spark, "acdz")
    )
    assert collect_rows(result_df) == multiset(
        ("a", "matched", 2),
        ("b", "missing", 0),
        ("c", "masked", 0),
        ("d", "surplus", 1),
    )


@pytest.mark.parametrize("seed", range(3))
def test_key_comparisons_match_set_operations_in_both_directions(spark, seed):
    rng = random.Random(seed)
    keys_a, keys_b = (rng.choices("abcdefghijklmnop", k=14) for _ in range(2))
    for source, target in ((keys_a, keys_b), (keys_b, keys_a), (keys_a, keys_a)):
        source_df = keys(spark, source).repartition(seed + 1)
        target_df = keys(spark, target)
        outcomes = {
            "matched": {*source} & {*target},
            "missing": {*source} - {*target},
            "surplus": {*target} - {*source},
        }
        expected = [
            (key, outcome, target.count(key))
            for outcome, key_set in outcomes.items()
            for key in key_set
        ]
        assert collect_rows(reconcile_keys(source_df, target_df, ["key"])) == multiset(
            *expected
        )
        assert collect_rows(
            keys_except(source_df.distinct(), target_df, ["key"])
        ) == multiset(*zip(outcomes["missing"]))
        assert collect_rows(
            keys_intersect(source_df.distinct(), target_df, ["key"])
        ) == multiset(*zip(outcomes["matched"]))


def test_row_comparison_is_null_safe(spark):
    source_df = frame(
        spark, "name string, phone string", [("a", None), ("a", None), ("b", "1")]
    )
    target_df = frame(spark, "name string, phone string", [("a", None), ("b", "2")])
    assert collect_rows(reconcile_rows(source_df, target_df)) == multiset(
        ("b", "1", "missing"), ("b", "2", "surplus")
    )


def test_reports_child_count_mismatches(spark):
    expected_df = frame(
        spark,
        "key string, expected int",
        [("same", 2), ("few", 3), ("many", 0), ("gone", 0)],
    )
    actual_df = frame(
        spark,
        "key string, actual int",
        [("same", 2), ("few", 1), ("many", 4), ("new", 0)],
    )
    assert collect_rows(
        reconcile_child_counts(expected_df, actual_df, ["key"])
    ) == multiset(
        ("few", "too_few", 3, 1, -2),
        ("many", "too_many", 0, 4, 4),
        ("gone", "missing", 0, None, None),
        ("new", "surplus", None, 0, None),
    )


def test_field_comparison_distinguishes_null_from_empty_string(spark):
    schema = "key string, name string, n int"
    expected_df = frame(
        spark, schema, [("same", None, None), ("both", None, 1), ("gone", "x", 1)]
    )
    actual_df = frame(
        spark, schema, [("same", None, None), ("both", "", 2), ("new", None, None)]
    )
    mismatches = multiset(
        ("both", "name", None, ""),
        ("both", "n", "1", "2"),
        ("gone", "missing", None, None),
    )
    assert (
        collect_rows(
            reconcile_fields(
                expected_df, actual_df, ["key"], ["name", "n"], surplus=False
            )
        )
        == mismatches
    )
    assert collect_rows(
        reconcile_fields(expected_df, actual_df, ["key"], ["name", "n"])
    ) == mismatches + multiset(("new", "surplus", None, None))


def test_multiset_comparison_detects_different_multiplicities(spark):
    source_df = frame(
        spark,
        "key string, value int",
        [("a", 1), ("a", 1), ("a", 2), ("b", None), ("c", 1)],
    )
    target_df = frame(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("a", 2), ("b", None), ("d", None)],
    )
    assert collect_rows(
        reconcile_multisets(
            keys(spark, "abcz"), source_df, target_df, ["key"], ["key"], ["value"]
        )
    ) == multiset(
        ("a", 3, 3, False, False),
        ("b", 1, 1, True, True),
        ("c", 1, 0, False, False),
        ("d", 0, 1, False, False),
    )


def test_parents_sharing_a_join_key_are_compared_independently(spark):
    parents_df = frame(
        spark,
        "key string, link int",
        [("same", 1), ("part", 1), ("none", 1), ("unlinked", None)],
    )
    source_df = frame(spark, "link int, value int", [(1, 5), (1, 6), (None, 5)])
    target_df = frame(
        spark,
        "key string, value int",
        [("same", 6), ("same", 5), ("part", 5), ("unlinked", 5)],
    )
    result_df = reconcile_multisets(
        parents_df, source_df, target_df, ["key"], ["link"], ["value"]
    )
    assert collect_rows(result_df.drop("incomplete")) == multiset(
        ("same", 2, 2, True),
        ("part", 2, 1, False),
        ("none", 2, 0, False),
        ("unlinked", 0, 1, False),
    )


def test_count_drift_classification(spark):
    cases = {
        (0, 0): "target_only",
        (5, 5): "match",
        (5, 0): "zero",
        (5, 2): "placeholder",
        (5, 7): "surplus",
        (5, 4): "missing",
        (2, 1): "missing",
    }
    drift = classify_count_drift("source", "target", 3)
    assert evaluate(spark, drift, "source int, target int", list(cases)) == list(
        cases.values()
    )


def gate(spark, counts, thresholds=GateThresholds()):
    df = frame(spark, "key string, source_count bigint, missing bigint", counts)
    return collect_rows(
        misalignment_gate(df, "key", ["missing"], ["missing"], thresholds),
        "key",
        "ratio_pct",
        "passed",
    )


def test_gate_thresholds_are_inclusive(spark):
    assert gate(spark, [("a", 50_000, 500)]) == multiset(
        ("a", 1.0, True), ("ALL", 1.0, True)
    )
    assert gate(spark, [("a", 1_000, 11)]) == multiset(
        ("a", 1.1, False), ("ALL", 1.1, False)
    )
    assert gate(spark, [("a", 1_000, 11)], GateThresholds(ratio_pct=2)) == multiset(
        ("a", 1.1, True), ("ALL", 1.1, True)
    )


def test_gate_total_fails_when_over_threshold_or_any_group_fails(spark):
    passing_groups = [("a", 100_000, 300), ("b", 100_000, 300)]
    assert gate(spark, passing_groups) == multiset(
        ("a", 0.3, True), ("b", 0.3, True), ("ALL", 0.3, False)
    )
    with_empty_group = [("a", 100, 0), ("b", 0, 0)]
    assert gate(spark, with_empty_group) == multiset(
        ("a", 0.0, True), ("b", None, False), ("ALL", 0.0, False)
    )


def test_verdict_flags_key_mismatches_despite_equal_totals(spark):
    verdicts = {
        (2, 0, 0, 0): "pass",
        (2, 1, 1, 0): "warn",
        (900, 500, 0, 0): "warn",
        (900, 0, 501, 0): "fail",
        (2, 0, 0, 1): "fail",
        (0, 0, 0, 0): "fail",
    }
    schema = "source_count int, missing int, surplus int, keyless int"
    assert evaluate(spark, reconcile_verdict(500), schema, list(verdicts)) == list(
        verdicts.values()
    )


def test_rollup_distinguishes_null_group_from_total(spark):
    findings_df = frame(
        spark,
        "reason string, provider string",
        [("zip", "a"), ("zip", "a"), ("zip", None)],
    )
    assert collect_rows(
        rollup_findings(findings_df, [], ["reason", "provider"])
    ) == multiset(
        ("zip", "a", 2), ("zip", None, 1), ("zip", "ALL", 3), ("ALL", "ALL", 3)
    )


def test_record_is_rejected_by_first_failing_gate(spark):
    rules = [
        {"gate": "first", "field": "state", "allowed": ["ca"]},
        {"gate": "first", "field": "price", "minimum": 10},
        {"gate": "first", "field": "price"},
        {"gate": "second", "field": "zip", "pattern": "1|12"},
        {"gate": "second"},
        None,
    ]
    rules_col = from_json(
        lit(json.dumps(rules)), StructType.fromDDL(PROVIDERS)["gates"].dataType
    )
    field_values = expr("map('state', state, 'price', price, 'zip', zip)")
    cases = {
        ("fine", "CA", "10", "12"): (None, None),
        ("both", "CA ", "", "123"): ("first", "price,state"),
        ("text", "ca", "ten", "1"): ("first", "price"),
        ("later", "ca", "11", "12\n"): ("second", "zip"),
        ("exempt", None, None, None): (None, None),
    }
    records_df = frame(
        spark, "id string, state string, price string, zip string", list(cases)
    )
    applicable_rules = when(col("id") != "exempt", rules_col)
    result_df = validate_contract(
        records_df,
        ["first", "second", "unused"],
        applicable_rules,
        lambda rule: field_values[rule["field"]],
    )
    assert collect_rows(result_df) == multiset(
        *(record + verdict for record, verdict in cases.items())
    )
