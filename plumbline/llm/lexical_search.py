"""Exact BM25 ranking of all documents for every query, over a sharded inverted index.

1. Build a sharded index in one pass over the texts (:mod:`plumbline.llm.postings`).
2. Aggregate the per-shard counts into corpus statistics, which are used to weight the query terms.
3. Hash-partition the queries into blocks. For each shard and block, join only the posting lists that the block
   needs and find each query's top-k documents (:mod:`plumbline.llm.top_documents`).
4. Merge the results across shards, with each task emitting only its local top-k.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.allotment import get_shuffle_partitions
from plumbline.llm.postings import (
    COUNT,
    PLACE,
    WHOLE_TEXT,
    index_documents,
    build_term_filter,
    extract_terms,
)
from plumbline.llm.top_documents import ScoredPostingList, top_k_documents
from plumbline.llm.words import string_parts
from plumbline.llm.workers import distribute_package, sanitize_text
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import top_n_per_group
from plumbline.storage import ScratchSpace


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Each occurrence of a term in the query contributes the term's weight times its impact.

    Attributes:
        k1_tenths: Term frequency saturation ``k1``, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalisation ``b``, as a percentage.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * ln((2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the term frequency that gives half the maximum impact for each document length, in thousandths."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies for the given :meth:`damping`, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + damping)


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches one shard of a corpus of ``n_docs`` documents and ``n_terms`` terms for one block of queries."""

    scoring: Bm25
    n_docs: int
    n_terms: int
    hits: int
    short_share: float

    def search(self, shard: pa.Table) -> pa.Table:
        """Return each query's top-k documents, given index rows that list each term's queries in ``askers``."""
        header = pc.index(shard["term"], WHOLE_TEXT).as_py()
        doc_ids = shard["doc_ids"][header].values
        doc_lengths = np.frombuffer(shard["counts"][header].as_py(), COUNT)
        posting_lists = self._scored_lists(
            shard, self.scoring.damping(doc_lengths, self.n_docs, self.n_terms)
        )

        term_queries = shard["askers"].combine_chunks()
        query_ids, weights = term_queries.flatten().flatten()
        queries = query_ids.dictionary_encode(null_encoding="encode")
        query_terms = (queries.indices, term_queries.value_parent_indices(), weights)
        postings_by_query = defaultdict(list)
        for query, row, weight in zip(
            *(column.to_pylist() for column in query_terms), strict=True
        ):
            postings_by_query[query].append(posting_lists[row]._replace(weight=weight))

        results = [
            (query, *hit)
            for query, query_postings in postings_by_query.items()
            for hit in top_k_documents(
                query_postings, self.hits, self.short_share * len(doc_lengths)
            )
        ]
        query, doc_idx, score = np.array(results, np.int64).reshape(-1, 3).T
        return pa.table(
            {
                "query_id": queries.dictionary.take(query),
                "doc_id": doc_ids.take(doc_idx),
                "score": score,
            }
        )

    def _scored_lists(
        self, shard: pa.Table, damping: np.ndarray
    ) -> list[ScoredPostingList]:
        buffer, offsets = string_parts(shard["places"].combine_chunks())
        doc_idx = buffer.view(PLACE).astype(np.int64)
        bounds = offsets // PLACE.itemsize
        impacts = self.scoring.impacts(
            string_parts(shard["counts"].combine_chunks())[0].view(COUNT),
            damping[doc_idx],
        )
        max_impacts = np.maximum.reduceat(impacts, bounds[:-1]).tolist()
        return list(
            map(
                ScoredPostingList,
                np.split(doc_idx, bounds[1:-1]),
                np.split(impacts, bounds[1:-1]),
                max_impacts,
            )
        )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    hits: int = 10,
    scoring: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "query_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Index ``docs`` on only the terms in ``queries`` and return the results of :func:`search_index`.

    To search a corpus repeatedly, persist its full index from :func:`~plumbline.llm.postings.index_documents`.
    """
    scratch = ScratchSpace(docs.sparkSession, "index")
    query_terms = scratch.materialize(
        extract_query_terms(queries, query_id_col, query_text_col)
    )
    index = index_documents(
        docs, build_term_filter(query_terms), id_col=id_col, text_col=text_col
    )
    return search_index(
        scratch.materialize(index), query_terms, hits=hits, scoring=scoring
    )


def extract_query_terms(
    queries: DataFrame, id_col: str = "query_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per ``query_id`` and ``term``, with the term frequency in ``repeats``.

    Duplicate input rows are dropped. Different texts with the same id, which may be null, form a single query.
    """
    texts = queries.select(
        col(id_col).alias("query_id"), sanitize_text(text_col).alias("text")
    ).distinct()
    terms = texts.select("query_id", explode(extract_terms(col("text"))).alias("term"))
    return terms.groupBy("query_id", "term").agg(count("*").alias("repeats"))


def search_index(
    index: DataFrame,
    query_terms: DataFrame,
    *,
    hits: int = 10,
    scoring: Bm25 = Bm25(),
    short_share: float = 0.125,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top ``hits`` documents per query as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``index`` is a materialised index and ``query_terms`` comes from :func:`extract_query_terms`. Only positive
    scores are returned, so a query may get fewer rows or none. Ties are broken by ascending ``doc_id``, nulls last.
    Texts with no terms, including nulls, never match and are excluded from the corpus statistics. Duplicate
    documents are counted and returned once per copy.

    A posting list is considered short if at most ``short_share`` of its shard's documents contain the term.
    ``block_queries`` is the number of queries searched together. Neither setting affects the result.
    """
    if hits < 1 or block_queries < 1:
        raise ValueError("hits and block_queries must be positive")
    distribute_package(index.sparkSession)
    totals = (
        index.filter(col("term") == WHOLE_TEXT)
        .agg(F.sum("n_docs"), F.sum("n_terms"))
        .first()
    )
    n_docs, n_terms = (total or 0 for total in totals)
    n_blocks = max(
        math.ceil(query_terms.select("query_id").distinct().count() / block_queries), 1
    )
    requests = _build_term_requests(
        index, query_terms, scoring.weight(col("holders"), n_docs), n_blocks
    )

    searcher = _ShardSearcher(scoring, n_docs, n_terms, hits, short_share)
    partition_keys = ["shard", "block"]
    postings = lookup(
        index.drop("n_docs", "n_terms"),
        requests,
        ["term"],
        "inner",
        spread_by=["shard"],
    )
    schema_df = postings.select(
        col("askers")[0]["query_id"], col("doc_ids")[0], lit(None).cast("long")
    )
    shard_hits = (
        postings.repartition(get_shuffle_partitions(postings), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(
            lambda shard: searcher.search(shard),
            schema_df.toDF("query_id", "doc_id", "score").schema,
        )
    )
    ranked = top_n_per_group(
        shard_hits,
        ["query_id"],
        [desc("score"), asc_nulls_last("doc_id")],
        hits,
        "rank",
    )
    return ranked.select("query_id", "rank", "doc_id", "score")


def _build_term_requests(
    index: DataFrame, query_terms: DataFrame, weight: Column, n_blocks: int
) -> DataFrame:
    """Materialise one row per ``block`` and ``term``, with its query ids and weights in ``askers``.

    Every block also requests the ``WHOLE_TEXT`` row, which lists each shard's documents.
    """
    scratch = ScratchSpace(index.sparkSession, "requests")
    doc_freqs = index.groupBy("term").agg(F.sum("n_docs").alias("holders"))
    weights = scratch.materialize(
        doc_freqs.select("term", weight.alias("weight")).filter(col("weight") > 0)
    )
    weighted_terms = lookup(
        query_terms, weights, ["term"], "inner", spread_by=["query_id"]
    ).select(
        pmod(xxhash64("query_id"), lit(n_blocks)).alias("block"),
        explode(array("term", lit(WHOLE_TEXT))).alias("term"),
        struct("query_id", (col("weight") * col("repeats")).alias("weight")).alias(
            "asker"
        ),
    )
    term_queries = collect_list(when(col("term") != WHOLE_TEXT, col("asker")))
    return scratch.materialize(
        weighted_terms.groupBy("block", "term").agg(term_queries.alias("askers"))
    )
