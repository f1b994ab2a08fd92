"""Test quality metrics against hand-computed values and reference implementations in Python and SQL."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plumbline.llm.quality import (
    COUNTS,
    RULES,
    STOP_WORDS,
    Rule,
    filter_quality,
    evaluate_quality,
)
from plumbline.llm.queries import QUALITY_RULES_SQL, quality_rules
from tests.helpers import multiset, frame, plan, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

LINES = [make_prose(10, seed) for seed in range(10)]

# For each rule, a synthetic text that violates only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(49),
    "repeated_phrases": f"{make_prose(30)} {make_prose(30)}",
    "word_length": " ".join(
        word * 4 if len(word) > 4 else word for word in make_prose(80).split()
    ),
    "symbols": make_prose(60) + " #$%&*<>",
    "few_stop_words": make_prose(60).upper(),
    "few_letters": " ".join([make_prose(60), *map(str, range(1000, 1030))]),
    "repeated_lines": make_prose(80) + "\nmenu" * 4,
    "bullet_lines": "\n".join(f" •{line}" for line in LINES),
    "ellipsis_lines": "...\n".join(LINES),
}


def test_query_matches_reference_sql(spark, samples, tmp_path):
    texts = [
        *(row["text"] for row in sample_rows(samples)),
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(300),
        *LOW_QUALITY_TEXTS.values(),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = (
        duckdb.from_arrow(table).query("documents", QUALITY_RULES_SQL).to_arrow_table()
    )
    result = quality_rules(spark, str(tmp_path))
    assert result.columns == expected.column_names
    assert collect_rows(result) == collect_rows(expected)


def reference_verdict(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_stop_words": sum(word[0].lower() + word[1:] in STOP_WORDS for word in words),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(line.lstrip(" ")[0] in "-*•‣◦" for line in lines),
        "n_ellipsis_lines": sum(
            line.rstrip(" ").endswith(("...", "…")) for line in lines
        ),
    }
    metrics = {
        rule: counts[rule.count] / counts.get(rule.per, 1)
        for rule in RULES
        if counts.get(rule.per, 1)
    }
    passed = {
        rule: (rule.minimum or 0) <= value <= (rule.maximum or value)
        for rule, value in metrics.items()
    }
    return *counts.values(), [rule.name for rule in passed if not passed[rule]]


def test_counts_and_violations_match_python_reference(spark, samples):
    texts = [
        *(row["text"] for row in sample_rows(samples)),
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(300),
        *LOW_QUALITY_TEXTS.values(),
    ]
    actual = collect_ordered(
        evaluate_quality(documents(spark, texts)), *COUNTS, "broken_rules"
    )
    assert actual == [reference_verdict(text or "") for text in texts]


def test_counts_match_hand_computed_values(spark):
    text = "a b c x\n \na b c x\n- The\xa0é 12 #|...\n \n"
    assert collect_ordered(
        evaluate_quality(documents(spark, [text, None])), *COUNTS
    ) == [
        (12, 21, 2, 2, 9, 8, 3, 1, 1, 1),
        (0,) * len(COUNTS),
    ]


def test_each_rule_rejects_its_low_quality_example(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    result = evaluate_quality(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), make_prose(50)])
    )
    assert collect_ordered(result, "broken_rules", "kept") == [
        *(([name], False) for name in LOW_QUALITY_TEXTS),
        ([], True),
    ]


def test_filter_decisions_agree_with_quality_labels(spark, samples):
    results = collect_ordered(
        quality_rules(spark, str(samples / "sf0.01")), "n_words", "kept"
    )
    labelled = [
        (*results[row["doc_id"]], row["quality"] == 1)
        for row in sample_rows(samples, "labels")
    ]
    correct = [
        passed == is_high_quality
        for n_words, passed, is_high_quality in labelled
        if n_words >= 50
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_repeat_counts_are_exact_for_very_long_texts(spark):
    # Use enough distinct trigrams to cause 32-bit hash collisions.
    unique_text = " ".join(f"w{i}" for i in range(300_000))
    result = evaluate_quality(
        documents(spark, [unique_text, unique_text + " w7 w8 w9", "la " * 200_000])
    )
    assert collect_ordered(
        result.drop("text").filter("n_repeat_words >= 0"), "n_repeat_words"
    ) == [0, 6, 200_000]


def test_rules_are_configurable(spark):
    docs = documents(spark, ["uno dos", "uno"])
    rules = [Rule("foreign", "n_stop_words", "n_words", maximum=0.5)]
    assert collect_ordered(
        evaluate_quality(docs, rules, stop_words=["uno"]), "kept"
    ) == [True, False]
    assert collect_ordered(evaluate_quality(docs, []), "kept") == [True, True]
    with pytest.raises(ValueError, match="n_typos"):
        evaluate_quality(docs, [Rule("typos", "n_typos")])


def test_filter_preserves_passing_rows_and_input_columns(spark):
    input_rows = [
        (1, make_prose(60)),
        (1, make_prose(60)),
        (None, make_prose(70)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", input_rows),
        "kept",
        "N_Words",
        "row",
        "words",
        "doc",
    )
    assert filter_quality(docs).columns == docs.columns
    assert collect_rows(filter_quality(docs), "doc_id", "kept") == multiset(
        (1, "clutter"), (1, "clutter"), (None, "clutter")
    )
    assert collect_rows(evaluate_quality(docs), "n_words", "words") == multiset(
        *((n, "clutter") for n in (60, 60, 70, 0, 0))
    )
    assert filter_quality(documents(spark, [])).count() == 0


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, samples):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        query_plan = plan(
            filter_quality(
                spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
            )
        )
    assert not any(node in query_plan for node in ("Exchange", "Python", "Arrow"))
    assert query_plan.count("array_remove(split(") == 1
