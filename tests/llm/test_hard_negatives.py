"""Test bit-packed dot products against plain matrix multiplication, and mined triplets against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from plumbline.llm.hard_negatives import mine_hard_negatives, max_rows_per_block
from plumbline.llm.packed_products import PackedCandidates, norm_upper_bound
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    plan,
    collect_rows,
    settings,
    max_shuffled_rows,
)
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
FIRST_VECTOR_FILTER = "vec_id = 0"


def brute_force(data, anchor_ids, scale=256):
    quantized = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in data
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized if row[0] in anchor_ids
    ):
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in quantized
            if vec_id != anchor_id
        )
        for pos_id, pos_score in [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label and 50 * pos_score <= -100 * score <= 95 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(negatives[:3], 1)
            ]
    return multiset(*triplets)


@pytest.mark.parametrize(
    "magnitude, fields", [(1, 9), (20, 4), (70, 3), (3_000, 2), (2**29, 1)]
)
def test_packed_scores_are_exact_at_bit_field_limits(magnitude, fields):
    vectors = np.random.default_rng(magnitude).integers(
        -magnitude, magnitude + 1, (101, 15)
    )
    vectors[:3] = [[magnitude], [-magnitude], [0]]
    packed = PackedCandidates(vectors, norm_upper_bound(vectors))
    assert packed.fields >= fields
    assert (
        packed.scores(vectors).tolist()
        == (vectors.astype(object) @ vectors.astype(object).T).tolist()
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(OverflowError):
        PackedCandidates(np.full((1, 9), 2**30), 1)
    with pytest.raises(Exception, match="too large for exact"):
        mine_hard_negatives(
            frame(spark, VECTORS_SCHEMA, [(0, [1e30], 1)]), expr(FIRST_VECTOR_FILTER)
        )


@pytest.mark.parametrize("session, block_rows", [({}, 8192), (LARGE_SCALE_CONF, 25)])
def test_triplets_match_brute_force_with_ties_and_label_skew(
    spark, session, block_rows
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 4, (240, 5)) / 7
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(240) < 0.4, 0, rng.integers(0, 40, 240))
    data = list(
        zip(
            rng.permutation(240).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )
    with settings(spark, session):
        triplets_df = mine_hard_negatives(
            frame(spark, VECTORS_SCHEMA, data),
            col("vec_id") % 4 == 0,
            block_rows=block_rows,
        )
        assert collect_rows(triplets_df) == brute_force(data, range(0, 240, 4))
        assert not any(
            operator in plan(triplets_df)
            for operator in ("Cartesian", "NestedLoop", "Broadcast")
        )


def test_rows_per_block_scale_inversely_with_dimensions():
    assert (
        len(
            {
                dimensions * max_rows_per_block(dimensions)
                for dimensions in (64, 1024, 16_384)
            }
        )
        == 1
    )
    assert (max_rows_per_block(0), max_rows_per_block(10**9)) == (
        max_rows_per_block(64),
        1,
    )


def test_low_dimensional_vectors_are_shuffled_once_for_thousands_of_anchors(spark):
    vectors_df = spark.range(9_000).selectExpr(
        "id AS vec_id", "array(1 + id % 97) AS embedding", "id % 50 AS label"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        triplets_df = mine_hard_negatives(
            vectors_df, lit(True), positives=1, negatives=1
        )
        assert max_shuffled_rows(triplets_df, "vector") == 9_000


def test_negative_score_bounds_are_inclusive(spark):
    data = [
        (0, [1.0], 1),
        (1, [100.0], 1),
        *((score, [float(score)], 2) for score in (49, 50, 95, 96)),
    ]
    triplets_df = mine_hard_negatives(
        frame(spark, VECTORS_SCHEMA, data), expr(FIRST_VECTOR_FILTER), scale=1
    )
    assert collect_rows(triplets_df) == multiset(
        (0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)
    )


def test_handles_invalid_rows_duplicate_ids_and_mixed_dimensions(spark):
    invalid_rows = [
        (10, None, 1),
        (11, [0.7, None], 2),
        (12, [0.7, math.nan], 2),
        (13, [0.7, -math.inf], 2),
    ]
    invalid_rows += [(14, [0.7], None), (None, [0.7], 2)]
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0], 1),
        (2, [], 1),
        (3, [-1.0, 0.0], 1),
        (4, [0.6, 5.0, 5.0], 2),
        (5, [], 2),
    ]
    duplicate_rows = [*valid_rows, (4, [0.9], 3)]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*invalid_rows, *valid_rows, *duplicate_rows]),
        "id",
        "vector",
        "rank",
        "is_anchor",
    )
    triplets_df = mine_hard_negatives(vectors_df, when(col("vec_id") != 1, True))
    assert collect_rows(triplets_df) == brute_force(valid_rows, {0, 2, 3, 4, 5})
    assert (0, 1, 1, 4, 65_536, 39_168) in collect_rows(triplets_df)


def test_handles_skewed_vector_dimensions(spark):
    rng = np.random.default_rng(2)
    data = [
        (vec_id, rng.random(4 if vec_id > 1 else 300_000).tolist(), vec_id % 2)
        for vec_id in range(20_000)
    ]
    triplets_df = mine_hard_negatives(
        frame(spark, VECTORS_SCHEMA, data), col("vec_id") < 4
    )
    assert collect_rows(triplets_df) == brute_force(data, range(4)) != multiset()


def test_supports_string_ids_and_labels(spark):
    data = [
        ("query", [1.0], "cats"),
        ("answer", [1.0], "cats"),
        ("b", [0.75], "dogs"),
        ("a", [0.75], ""),
    ]
    vectors_df = frame(spark, "key string, v array<float>, topic string", data)
    triplets_df = mine_hard_negatives(
        vectors_df,
        col("key") == "query",
        id_col="key",
        vector_col="v",
        label_col="topic",
    )
    assert collect_rows(triplets_df, "positive_id", "rank", "negative_id") == multiset(
        ("answer", 1, "a"), ("answer", 2, "b")
    )


@pytest.mark.parametrize(
    "data", [[], [(1, [1.0], 1)], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_positives_or_negatives(spark, data):
    triplets_df = mine_hard_negatives(
        frame(spark, VECTORS_SCHEMA, data), expr(FIRST_VECTOR_FILTER)
    )
    assert triplets_df.count() == 0
    assert triplets_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
