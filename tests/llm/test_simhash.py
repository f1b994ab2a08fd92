"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from plumbline.llm.queries import simhash_near_duplicates
from plumbline.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tests.helpers import LARGE_SCALE_CONF, multiset, frame, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    make_fuzz_texts,
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)),
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def pairs_within_distance(hashes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_fingerprints_match_python_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *make_fuzz_texts(200),
        "Two Words",
        "a tie of two",
        make_prose(70_000),
        "la " * 70_000,
    ]
    assert [fingerprint(text.encode(), 3) & UINT64_MASK for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", range(6))
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for bit_positions in [
        range(64),
        range(16),
        range(48, 64),
        range(12, 20),
        range(0, 64, 9),
    ] * 8:
        base_fingerprint = rng.getrandbits(64)
        for n_flips in (0, distance, distance + 1):
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint
                    ^ sum(1 << bit for bit in rng.sample(bit_positions, n_flips))
                )
            )
    edges = list(
        collect_rows(
            build_hamming_edges(
                frame(spark, "fingerprint long", [(value,) for value in fingerprints]),
                distance,
            )
        )
    )
    expected_pairs = pairs_within_distance(
        {value: value for value in fingerprints}, distance
    )
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected_pairs))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_pairs
    )


def test_dense_bucket_emits_star_edges_instead_of_all_pairs(spark):
    fingerprints = list(range(1_024))
    edges = collect_rows(
        build_hamming_edges(
            frame(spark, "fingerprint long", [(value,) for value in fingerprints]), 3
        ).distinct()
    )
    assert set(reference_components(fingerprints, edges).values()) == {0}
    assert len(edges) < 0.6 * len(
        pairs_within_distance({value: value for value in fingerprints}, 3)
    )


def test_query_matches_brute_force(spark, samples, tmp_path):
    texts = [row["text"] for row in sample_rows(samples)]
    texts += [
        f"{text} {make_prose(n_extra_words)}"
        for text in texts[:40]
        for n_extra_words in (1, 3, 9)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_components(fingerprints, pairs_within_distance(fingerprints, 3))
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert collect_rows(simhash_near_duplicates(spark, str(tmp_path))) == multiset(
        *(
            (doc_id, f"{value:016x}", groups[doc_id])
            for doc_id, value in fingerprints.items()
        )
    )


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_grouping_handles_edge_case_rows_and_skew(spark, session):
    texts = [*EDGE_CASE_TEXTS, *[make_prose(60)] * 30]
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "root", "_source"
    )
    with settings(spark, session):
        assert collect_ordered(simhash_groups(docs), "component_id") == [
            0,
            0,
            0,
            3,
            4,
            5,
            6,
            6,
            *[8] * 30,
        ]


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, session
):
    text_a, text_b, text_c, text_d = (make_prose(3_000, seed) for seed in range(4))
    input_rows = [
        (5, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_d),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", [*input_rows, (None, text_d)]),
        "row",
        "stays",
        "count",
    )
    with settings(spark, session):
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert collect_rows(deduplicated_df, "doc_id", "text") == multiset(
            (2, text_a + " more"), (7, text_b), (7, text_c), (None, text_d)
        )


def test_empty_input_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        simhash_groups(documents(spark, []), max_distance=9)
