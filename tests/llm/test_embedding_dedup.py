"""Test binary quantization and LSH against theoretical bounds, and embedding clusters against brute force."""

from dataclasses import replace

import numpy as np
import pytest

from plumbline.llm.binary_codes import Quantizer
from plumbline.llm.embedding_dedup import cluster_embeddings
from plumbline.llm.hyperplanes import NO_BUCKET, Hyperplanes, choose_lsh_params
from plumbline.llm.queries import embedding_near_duplicates
from tests.helpers import LARGE_SCALE_CONF, multiset, frame, collect_rows, settings
from tests.llm.corpus import reference_components, sample_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(matrix: np.ndarray):
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return multiset(
        *(
            (row, int(adjacency[row].sum()) - 1, root, row == root)
            for row, root in components.items()
        )
    )


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(1)
    vector = l2_normalize(rng.standard_normal((1, 24)))
    neighbour = make_vectors_at_cosine(vector, 0.9, rng)
    quantizers = [Quantizer(24, seed) for seed in range(400)]
    estimates = [
        quantizer.estimate(quantizer.encode(vector), quantizer.encode(neighbour))[0, 0]
        for quantizer in quantizers
    ]
    assert abs(np.mean(estimates) - 0.9) < 3 * np.std(estimates) / 20


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_error_bounds_keep_similar_pairs_and_prune_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(2)
    quantizer = Quantizer(dimensions, 0)
    vectors = l2_normalize(rng.standard_normal((1_000, dimensions)))
    codes, near, far = (
        quantizer.encode(make_vectors_at_cosine(vectors, cosine, rng))
        for cosine in (1, 0.95, 0.3)
    )
    z_scores = (
        quantizer.estimate(codes, near) - 0.95
    ).diagonal() / quantizer.standard_error(codes, near, 0.95).diagonal()
    assert 0.4 < z_scores.std() < 1.1
    assert quantizer.may_reach(codes, near, 0.95, 5).diagonal().all()
    assert not quantizer.may_reach(codes, far, 0.95, 5).diagonal().any()


def test_lsh_params_meet_target_miss_rate_across_dataset_sizes():
    for n_vectors in (0, 10**3, 10**6, 10**10):
        n_bits, n_tables = choose_lsh_params(n_vectors, 0.95, 1e-4, 1024)
        assert n_vectors / 2**n_bits <= 512
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** n_bits) ** n_tables <= 1e-4


def make_correlated_vectors(
    count: int, mean_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    return l2_normalize(
        np.sqrt(mean_cosine)
        + np.sqrt(1 - mean_cosine) * rng.standard_normal((count, 64))
    )


def keys_by_table(
    planes: Hyperplanes, unit_vectors: np.ndarray, max_tables: int
) -> np.ndarray:
    keys, counts = planes.buckets(unit_vectors)
    matrix = np.full((len(unit_vectors), max_tables), NO_BUCKET)
    matrix[np.arange(max_tables) < counts[:, None]] = keys
    return matrix


def test_correlated_vectors_at_most_double_tile_row_count():
    def count_tile_rows(mean_cosine):
        vectors = make_correlated_vectors(50_000, mean_cosine, np.random.default_rng(4))
        planes = Hyperplanes(
            choose_lsh_params(len(vectors), 0.95, 1e-4, 1024).bits, 0.95, 1e-4, 0
        )
        tables = keys_by_table(
            planes.fitted([vectors[:2048]], len(vectors) / 1024), vectors, 80
        ).T
        bucket_sizes = np.concatenate(
            [np.bincount(keys[keys != NO_BUCKET]) for keys in tables]
        )
        return (bucket_sizes * np.ceil(bucket_sizes / 1024)).sum()

    assert count_tile_rows(0.6) <= 2 * count_tile_rows(0)


@pytest.mark.parametrize("lean", [0, 0.6, 0.75, 0.9, 1])
def test_lsh_meets_target_miss_rate_at_any_angle_to_mean_direction(lean):
    rng = np.random.default_rng(5)
    planes = Hyperplanes(9, 0.95, 0.01, 0).fitted(
        [make_correlated_vectors(2048, 0.6, rng)], 200
    )
    vectors = make_correlated_vectors(5_000, lean, rng)
    left_keys, right_keys = (
        keys_by_table(planes, batch, 80)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert ((left_keys == right_keys) & (left_keys != NO_BUCKET)).any(
        axis=1
    ).mean() >= 0.985


def test_correlated_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base_vectors = np.vstack(
        [make_correlated_vectors(500, 0.6, rng), make_correlated_vectors(20, 0.93, rng)]
    )
    matrix = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[400:], 0.951, rng)]
    )
    clusters_df = cluster_embeddings(
        frame(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))), block_rows=200
    )
    assert collect_rows(clusters_df) == brute_force(matrix)


def make_clustered_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate unit vectors in four clusters with a within-cluster cosine similarity of about 0.7."""
    return make_vectors_at_cosine(
        np.eye(64)[rng.integers(4, size=count)], np.sqrt(0.7), rng
    )


def test_extra_hash_bits_split_clusters_and_preserve_miss_rate():
    def count_tile_rows(planes):
        tables = keys_by_table(planes, vectors, 400).T
        bucket_sizes = np.concatenate(
            [
                np.unique(keys[keys != NO_BUCKET], return_counts=True)[1]
                for keys in tables
            ]
        )
        return (bucket_sizes * np.ceil(bucket_sizes / 4)).sum()

    rng = np.random.default_rng(7)
    vectors = make_clustered_vectors(10_000, rng)
    unfitted = Hyperplanes(
        choose_lsh_params(len(vectors), 0.95, 0.01, 4).bits, 0.95, 0.01, 0
    )
    fitted = unfitted.fitted([vectors[:2048]], len(vectors) / 4)
    alternative_bits = (0, fitted.extra_bits - 3, fitted.extra_bits + 3)
    baseline_cost, short_key_cost, long_key_cost = (
        count_tile_rows(replace(fitted, extra_bits=extra_bits))
        for extra_bits in alternative_bits
    )
    assert count_tile_rows(fitted) < min(
        0.6 * baseline_cost, short_key_cost, long_key_cost
    )
    left_keys, right_keys = (
        keys_by_table(fitted, batch, 400)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert ((left_keys == right_keys) & (left_keys != NO_BUCKET)).any(
        axis=1
    ).mean() >= 0.985
    assert left_keys.max() < 2**unfitted.bits


def test_clustered_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base_vectors = make_clustered_vectors(400, rng)
    matrix = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:100], 0.951, rng)]
    )
    clusters_df = cluster_embeddings(
        frame(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))), block_rows=64
    )
    assert collect_rows(clusters_df) == brute_force(matrix)


def test_distinct_vectors_with_same_id_have_separate_edges_and_share_a_component(spark):
    input_rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.1]),
        (5, [0.0, 1.0]),
        (5, [1.0, 2.0, 3.0]),
        (9, [0.1, 1.0]),
    ]
    assert collect_rows(
        cluster_embeddings(frame(spark, VECTORS_SCHEMA, input_rows))
    ) == multiset(
        (1, 1, 1, True),
        (5, 1, 1, False),
        (5, 1, 1, False),
        (5, 0, 1, False),
        (9, 1, 1, False),
    )


@pytest.mark.parametrize("session, block_rows", [({}, 1024), (LARGE_SCALE_CONF, 40)])
def test_edge_counts_and_clusters_match_brute_force(spark, session, block_rows):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((150, 64)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    dense_cluster = make_vectors_at_cosine(
        base_vectors[1:2].repeat(130, axis=0), 0.975, rng
    )
    near_threshold = [
        make_vectors_at_cosine(base_vectors[10:50], cosine, rng)
        for cosine in (0.95 + 1e-9, 0.95 - 1e-9)
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                dense_cluster,
                *near_threshold,
                4 * base_vectors[10:11].repeat(90, axis=0),
            ]
        )
    )
    with settings(spark, session):
        clusters_df = cluster_embeddings(
            frame(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))),
            block_rows=block_rows,
        )
        assert collect_rows(clusters_df) == brute_force(matrix)


def test_query_matches_brute_force(spark, samples):
    matrix = np.array([row["embedding"] for row in sample_rows(samples, "embeddings")])
    assert collect_rows(
        embedding_near_duplicates(spark, str(samples / "sf0.01"))
    ) == brute_force(matrix)


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [5.0]),
        (23, [5.0]),
        (None, [5.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]),
        "digest",
        "kept",
        "table",
    )
    assert collect_rows(cluster_embeddings(vectors_df)) == multiset(
        *((row, 0, row, True) for row in [*range(len(invalid_vectors)), 22]),
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (23, 1, 23, True),
            (23, 1, 23, True),
            (None, 0, None, False),
        ],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(frame(spark, VECTORS_SCHEMA, [])).count() == 0
