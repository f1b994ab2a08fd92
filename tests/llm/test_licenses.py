"""Test license matching against hand-written cases and a brute-force search."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.licenses import LicenseIndex, tokenize_license_text, scan_licenses
from plumbline.llm.queries import license_scan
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

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
INDEX = LicenseIndex(TEMPLATES, slack=3)


def find_notice_labels(text: str) -> list[str]:
    return [
        match.label
        for match in INDEX.find(tokenize_license_text(text.encode()))
        if not match.mention
    ]


def plain_search(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_mentions_match_brute_force(spark, samples, tmp_path):
    phrase_edge_cases = [
        "CC_BY cc cc by",
        "ALL\nRIGHTS,reserved",
        "all rights reservedé",
        "rights reserved",
        "by cc",
        "cc by " * 999,
    ]
    texts = [
        *(row["text"] for row in sample_rows(samples)),
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(100),
        *phrase_edge_cases,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result = license_scan(spark, str(tmp_path))
    assert collect_ordered(
        result, "n_words", "n_base", "first_word", "last_word", "base_labels"
    ) == [*map(plain_search, texts)]
    for base_labels, labels, score in collect_ordered(
        result, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            0 < score <= 1 if labels else score == 0
        )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc", "reserved"} <= set(
        collect_ordered(result, "labels")
    )


def test_each_template_text_matches_only_its_own_template():
    for template in TEMPLATES:
        words = tokenize_license_text(
            f"{make_prose(20)} {template.text} {make_prose(20, 1)}".encode()
        )
        actual = [
            (match.label, match.score)
            for match in INDEX.find(words)
            if match.mention == template.mention
        ]
        assert actual == [(template.label, 1.0)]


def test_key_phrases_are_mandatory_and_must_be_near_each_other():
    assert find_notice_labels("// Apache License\n// 2.0") == ["apache-2.0"]
    assert find_notice_labels("Licensed under the Apache License, Version 1.1") == []
    assert (
        find_notice_labels(
            "The Apache License is one thing, and release number 2.0 another"
        )
        == []
    )
    assert (
        find_notice_labels("License the Apache 2.0")
        == find_notice_labels("mit der Lizenz, license mit")
        == []
    )
    assert find_notice_labels(
        "GNU Lesser General Public License version 3 or MIT license"
    ) == ["lgpl-3.0", "mit"]


def brute_force_notices(text: str) -> list[tuple[int, int]]:
    """Try every template at every word offset and return (start, length) for each notice not nested in another."""
    words, spans = tokenize_license_text(text.encode()), set()
    for template in (candidate for candidate in TEMPLATES if not candidate.mention):
        parts = [
            tokenize_license_text(part.encode())
            for part in re.split("[{}]", template.text)
        ][1:]
        for start in range(len(words)):
            end = start
            for index in range(0, len(parts), 2):
                expected_pos, slack, phrase = (
                    start + sum(map(len, parts[:index])),
                    3 * bool(index),
                    parts[index],
                )
                window = range(max(expected_pos - slack, end), expected_pos + slack + 1)
                end = next(
                    (
                        pos + len(phrase)
                        for pos in window
                        if words[pos : pos + len(phrase)] == phrase
                    ),
                    len(words) + 1,
                )
            spans |= {(start, end)} if end <= len(words) else set()
    outermost = (
        span
        for span in spans
        if not any(low <= span[0] and span[1] <= high for low, high in spans - {span})
    )
    return sorted((start, end - start) for start, end in outermost)


def test_index_matches_brute_force():
    # Corrupt the notices by randomly deleting and inserting words.
    rng, n_matches = random.Random(1), 0
    for _ in range(300):
        words = " ".join(
            template.text for template in rng.choices(TEMPLATES, k=3)
        ).split()
        text = " ".join(
            rng.choices([word, "", f"{word} and so"], [20, 1, 1])[0] for word in words
        )
        matches = INDEX.find(tokenize_license_text(text.encode()))
        actual = [
            (match.first_word, match.n_words) for match in matches if not match.mention
        ]
        assert actual == brute_force_notices(text)
        n_matches += len(actual)
    assert n_matches > 400
    assert not {b"and", b"all", b"by", b"the", b"1", b"2"} & set(INDEX.postings)


@pytest.mark.parametrize(
    "expression, labels",
    [
        ("Apache-2.0 OR MIT", ["apache-2.0", "mit"]),
        ("MIT-0. And so on", ["mit-0"]),
        ("(GPL-2.0+ WITH Linux-syscall-note) AND (ISC OR ISC) */", ["gpl-2.0+", "isc"]),
        ("\nMIT", []),
    ],
)
def test_extracts_each_license_from_spdx_expression(expression, labels):
    _, [matches] = INDEX(
        pa.array([f"é /* SPDX-License-Identifier: {expression}\nAll rights reserved"])
    )
    assert [match.label for match in matches] == [*labels, "reserved"]


def test_score_increases_with_template_coverage():
    texts = [
        b"MIT license",
        b"under the MIT license",
        b"Released under the MIT license",
    ]
    scores = [INDEX.find(tokenize_license_text(text))[0].score for text in texts]
    assert 0 < scores[0] < scores[1] < scores[2] == 1


def test_scan_handles_custom_templates_and_edge_case_rows(spark):
    # A fictional license.
    templates = [Template("house", "offered under {House Terms} of {edition nine}")]
    notice = "house terms, edition nine"
    input_rows = [
        (1, notice),
        (1, notice),
        (2, None),
        (None, f"{make_prose(300_000)} {notice}"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", input_rows), "matches", "n_words"
    )
    assert collect_rows(
        scan_licenses(docs, templates),
        "doc_id",
        "n_words",
        "matches.first_word",
        "matches.label",
    ) == multiset(
        *[(1, 4, [0], ["house"])] * 2,
        (2, 0, [], []),
        (None, 300_004, [300_000], ["house"]),
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(docs, [Template("vague", "some {word}")])
