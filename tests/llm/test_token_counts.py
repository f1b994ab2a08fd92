"""Test prefix token counts against encoding each prefix separately with the reference tokenizer."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plumbline.llm.queries import token_counts, tokenizer_file
from plumbline.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
)
from tests.helpers import multiset, frame, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def count():
    reference = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    return lambda text: len(reference.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(tokenizer_file(VOCABULARY))


def test_prefix_counts_match_reference_tokenizer(counter, count):
    for seed in range(2):
        texts = make_fuzz_texts(800, seed)
        expected = [
            [count(text[: end + 1]) for end in range(len(text))] for text in texts
        ]
        assert counter.prefix_counts(pa.array(texts)).to_pylist() == expected


def test_character_classes_match_reference_tokenizer(counter, count):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x33000, 7)]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}.\n\n{chr(code_point)}"
        for code_point in code_points
    ]
    assert [
        counts[-1] for counts in counter.prefix_counts(pa.array(texts)).to_pylist()
    ] == list(map(count, texts))


def test_prefix_counts_are_exact_for_very_long_words(counter, count):
    texts = [
        "-" * 2_500,
        make_prose(900).replace(" ", ""),
        "中文" * 500,
        " " * 3_000 + "x",
    ]
    for text, counts in zip(
        texts, counter.prefix_counts(pa.array(texts)).to_pylist(), strict=True
    ):
        ends = [*range(1, len(text), 97), len(text)]
        assert [counts[end - 1] for end in ends] == [count(text[:end]) for end in ends]


def test_query_matches_reference_tokenizer(spark, samples, count):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count(row["text"]))
        for row in sample_rows(samples)
    ]
    result = token_counts(spark, str(samples / "sf0.01"))
    assert collect_rows(result.drop("chars_within_limit")) == multiset(
        *((*row, row[2] > 512) for row in expected)
    )


def test_token_budgets_and_truncation_use_prefix_counts(spark, count):
    texts = [*EDGE_CASE_TEXTS, "internationalization is long", *make_fuzz_texts(40)]
    docs = documents(spark, texts)
    counts_df = count_tokens(
        with_conflicting_columns(docs, "n_tokens", "_source"),
        tokenizer_file(VOCABULARY),
        budgets=[0, 2, 99],
        keep_prefixes=True,
    )
    result = counts_df.join(docs, "doc_id").withColumns(
        {
            "cut": truncate("text", "prefix_tokens", 2),
            "five": tokens_in_prefix("prefix_tokens", lit(5)),
        }
    )

    def max_prefix_length(text: str | None, budget: int) -> int:
        return max(
            end
            for end in range(len(text or "") + 1)
            if count((text or "")[:end]) <= budget
        )

    assert collect_ordered(result, "n_tokens", "fitting_chars", "cut", "five") == [
        (
            count(text),
            [0, max_prefix_length(text, 2), max_prefix_length(text, 99)],
            text and text[: max_prefix_length(text, 2)],
            count(text and text[:5]),
        )
        for text in texts
    ]


def test_handles_long_text_duplicate_rows_and_empty_input(spark, count):
    long_text = make_prose(700_000)
    docs = frame(
        spark, "doc_id long, text string", [(None, long_text), (1, "a b"), (1, "a b")]
    )
    counts_df = count_tokens(docs, tokenizer_file(VOCABULARY))
    assert collect_rows(counts_df, "doc_id", "n_tokens") == multiset(
        (None, count(long_text)), (1, 2), (1, 2)
    )
    assert count_tokens(documents(spark, []), tokenizer_file(VOCABULARY)).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(tokenizer_file("word_bpe_49k.json"))
