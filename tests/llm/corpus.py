"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï cödé 中文 😀\xa0end",
    "a\x00b\r\nc\x0bd",
    "same row",
    "same row",
]

# Fragments that trigger tokenizer edge cases when concatenated.
FRAGMENTS = [
    *[
        "a",
        "the",
        "Th",
        "ing",
        "aaaa",
        "é",
        "é",
        "İ",
        "中",
        "😀",
        "。",
        "1",
        "23",
        "-----",
        "=",
        ";",
        ",",
        ".",
    ],
    *[
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "▁",
    ],
    *["'re", "'ll", "'", "'s", "<|endoftext|>", "<|startoftext|>", "<s>", "<", "|"],
]


def make_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def make_prose(n_words: int, seed: int = 0) -> str:
    """Generate text that passes the quality rules by mixing synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "he", "ing", "ed", "st", "ou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    words[::4] = rng.choices(["the", "of", "and", "that"], k=len(words[::4]))
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return frame(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted by ``df``'s first column, nulls first."""
    rows = sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[df.columns[0]] is not None, row[df.columns[0]]),
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def sample_rows(
    samples: Path, table: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    """Read the rows of a sample table, sorted by ID."""
    arrow_table = pq.read_table(samples / scale / f"{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def reference_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using naive union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
