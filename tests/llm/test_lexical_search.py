"""Test hybrid top-k posting list traversal and BM25 search against exhaustive scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from plumbline.llm.lexical_search import (
    extract_query_terms,
    search_documents,
    search_index,
)
from plumbline.llm.postings import index_documents
from plumbline.llm.queries import BENCHMARK_SEARCH_SQL, benchmark_search
from plumbline.llm.top_documents import (
    PostingCursor,
    ScoredPostingList,
    top_k_documents,
)
from plumbline.storage import ScratchSpace
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    multiset,
    frame,
    collect_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    make_prose,
    with_conflicting_columns,
)

QUERIES_SCHEMA = "query_id long, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, queries, top_k):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def bm25_score(query_terms, counts):
        length_norm = 12 * (75 + 25 * counts.total() * n_docs // n_terms)
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms
        )

    results = []
    for query_id, text in queries:
        ranked = sorted(
            (-bm25_score(terms(text), counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        ]
    return multiset(*results)


def random_posting_list(rng, n_docs, length, weight, max_impact):
    impacts = rng.integers(0, max_impact + 1, length)
    return ScoredPostingList(
        np.sort(rng.choice(n_docs, length, replace=False)),
        impacts,
        int(impacts.max()),
        weight,
    )


@pytest.mark.parametrize("short_length", [0, 12, 60])
def test_top_k_matches_exhaustive_scoring(short_length):
    rng = np.random.default_rng(short_length)
    for _ in range(400):
        lengths, top_k = rng.choice([1, 3, 10, 30, 60], rng.integers(0, 7)), int(
            rng.integers(1, 9)
        )
        posting_lists = [
            random_posting_list(rng, 60, length, int(rng.integers(1, 4)), 3)
            for length in lengths
        ]
        scores = np.zeros(60, int)
        for postings in posting_lists:
            scores[postings.places] += postings.weight * postings.impacts
        ranked = [
            (doc_index, scores[doc_index])
            for doc_index in np.argsort(-scores, kind="stable")
            if scores[doc_index]
        ]
        assert top_k_documents(posting_lists, top_k, short_length) == ranked[:top_k]


def test_top_k_skips_most_postings_in_long_lists(monkeypatch):
    rng = np.random.default_rng(1)
    visits = []
    original_pass_over = PostingCursor.pass_over
    common = [random_posting_list(rng, 20_000, 15_000, 1, 100) for _ in range(5)]
    rare = [random_posting_list(rng, 20_000, 200, 10, 100) for _ in range(8)]
    monkeypatch.setattr(
        PostingCursor,
        "pass_over",
        lambda cursor, doc_index: visits.append(doc_index)
        or original_pass_over(cursor, doc_index),
    )
    assert len(top_k_documents([*common, *rare], 10, 1_000)) == 10
    assert 0 < len(visits) < 0.02 * 5 * 15_000


@pytest.mark.parametrize(
    "session, shard_docs, block_queries", [({}, 1_000, 100), (LARGE_SCALE_CONF, 7, 4)]
)
def test_ranking_is_independent_of_shard_and_block_size(
    spark, session, shard_docs, block_queries
):
    texts = [
        *(make_prose(5 + 3 * seed, seed) for seed in range(120)),
        *[make_prose(30, 500)] * 80,
        *make_fuzz_texts(60),
        make_prose(30_000),
    ]
    docs = list(
        zip(random.Random(1).sample(range(1_000), len(texts)), texts, strict=True)
    )
    query_texts = [
        *(make_prose(12, seed) for seed in range(495, 505)),
        *make_fuzz_texts(10, 3),
        "THE the of",
        make_prose(400),
    ]
    queries = list(enumerate(query_texts))
    with settings(spark, session):
        index = index_documents(
            frame(spark, "doc_id long, text string", docs).repartition(2),
            shard_docs=shard_docs,
        )
        materialized_index = ScratchSpace(spark, "index").materialize(index)
        query_terms = extract_query_terms(frame(spark, QUERIES_SCHEMA, queries))
        assert collect_rows(
            search_index(
                materialized_index, query_terms, hits=6, block_queries=block_queries
            )
        ) == brute_force(docs, queries, 6)


def test_search_handles_edge_case_documents_and_queries(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, "same row"),
        (None, "same row"),
        (20, "ünï X_y"),
        (21, "..."),
    ]
    queries = [
        *enumerate([None, "", "?!", "unheard", "Ünï", "ROW row", "😀\xa0end", "x b"]),
        (None, "same"),
    ]
    result = search_documents(
        with_conflicting_columns(
            frame(spark, "doc_id long, text string", docs),
            "term",
            "score",
            "shard",
            "query_id",
        ),
        with_conflicting_columns(
            frame(spark, QUERIES_SCHEMA, queries * 2), "term", "rank", "doc_id"
        ),
    )
    assert collect_rows(result) == brute_force(docs, queries, 10)


@pytest.mark.parametrize(
    "texts, queries", [([], [(1, "a")]), (["a"], []), ([None, " "], [(1, "a")])]
)
def test_empty_documents_or_queries_return_no_results(spark, texts, queries):
    result = search_documents(
        documents(spark, texts), frame(spark, QUERIES_SCHEMA, queries)
    )
    assert (result.columns, result.count()) == (
        ["query_id", "rank", "doc_id", "score"],
        0,
    )


def test_query_matches_reference_sql(spark, samples):
    assert_matches_sql(
        benchmark_search(spark, str(samples / "sf0.01")),
        samples / "sf0.01",
        BENCHMARK_SEARCH_SQL,
    )
