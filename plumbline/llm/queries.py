"""Queries that run each operator on a full corpus table with production settings and return a compact result.

Every query takes a session and the directory containing ``documents``, ``embeddings``, ``pages`` and ``benchmark``.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from plumbline.llm.byte_pairs import encode_texts
from plumbline.llm.embedding_dedup import cluster_embeddings
from plumbline.llm.html_text import extract_main_text, fit_block_classifier
from plumbline.llm.language import fit_language_model, identify_languages
from plumbline.llm.lexical_search import search_documents
from plumbline.llm.licenses import format_labels, scan_licenses
from plumbline.llm.packing import split_into_pieces, pack_pieces
from plumbline.llm.quality import evaluate_quality
from plumbline.llm.sentence_pieces import encode_pieces
from plumbline.llm.sharding import assign_shards
from plumbline.llm.simhash import simhash_groups
from plumbline.llm.token_counts import count_tokens
from plumbline.storage import ScratchSpace, join_path

TOKEN_LIMIT = 512
WINDOW = 2048
END_ID = 1
MAX_PADDING = 0.01
SHARDS = 16
HITS = 20

# DuckDB equivalent of :func:`quality_rules`, over a view named ``documents``.
QUALITY_RULES_SQL = (
    files(__package__).joinpath("sql", "quality_rules.sql").read_text(encoding="utf-8")
)

# SQL equivalent of :func:`benchmark_search`, over the views ``documents`` and ``benchmark``.
BENCHMARK_SEARCH_SQL = (
    files(__package__)
    .joinpath("sql", "benchmark_search.sql")
    .read_text(encoding="utf-8")
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir, or set TOKENIZER_DIR to the folder of the vocabulary files"
        )
    return os.path.join(directory, name)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the token limit, and how many characters fit."""
    vocab_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(
        read_corpus(spark, data_dir), vocab_path, budgets=[TOKEN_LIMIT]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("chars_within_limit"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to exactly the original text."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(read_corpus(spark, data_dir), model_path, verify=True).select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine threshold 0.95, its cluster, and whether to keep it."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and the result of all rules."""
    base_rules = array(lit("too_short"), lit("repeated_phrases"))
    return evaluate_quality(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, all_ids: bool = True
) -> DataFrame:
    """Split and pack ``docs`` into sequences, returning each piece's position, ``ids`` and their checksum."""
    raw_pieces = split_into_pieces(
        docs,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        window=WINDOW,
        end_id=END_ID,
    )
    pieces = raw_pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    materialized_df = ScratchSpace(docs.sparkSession, "pieces").materialize(pieces)
    packed_df = pack_pieces(
        materialized_df, window=WINDOW, max_padding=MAX_PADDING, all_ids=all_ids
    )
    return packed_df.withColumn("ids_crc32", coalesce(crc32("ids"), "ids_crc32"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its ids."""
    return pack_documents(
        read_corpus(spark, data_dir), tokenizer_dir, all_ids=False
    ).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain licence mentions (``base``), the labels of all its matches and their best score.

    A mention is only a few words with no supporting licence text, so it scores half as much as a notice.
    """
    matches = col("matches")
    mentions = F.filter("matches", lambda match: match.mention)
    scores = transform(
        matches, lambda match: match.score / when(match.mention, 2).otherwise(1)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.first_word).alias("first_word"),
        array_max(mentions.first_word).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. ``law`` is ``rows``: shard sizes differ by at most one row.

    With bounded loads, a document's shard also depends on other documents, so ``grown_shard`` (the
    assignment by key alone after adding one shard) is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    digests = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(digests, SHARDS, tie_break=()).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its ids and decoded text."""
    vocab_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return encode_texts(read_corpus(spark, data_dir), vocab_path, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-matching documents for each benchmark item to help detect benchmark contamination."""
    docs, items = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    hits = search_documents(docs, items, hits=HITS, query_id_col="item_id")
    return hits.withColumnRenamed("query_id", "item_id")
