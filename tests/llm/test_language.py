"""Test forward-backward against brute-force enumeration, and language ID against held-out labels."""

import copy
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plumbline.llm import language
from plumbline.llm.crf import ChainBatch
from plumbline.llm.language import (
    sample_excerpts,
    filter_languages,
    fit_language_model,
    identify_languages,
)
from plumbline.llm.queries import language_id, read_corpus
from tests.helpers import multiset, frame, collect_rows
from tests.llm.corpus import (
    documents,
    collect_ordered,
    sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, samples):
    return fit_language_model(
        read_corpus(spark, str(samples / "sf0.01")).filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(samples) -> dict[str, list[str]]:
    """Return words from held-out documents, grouped by language."""
    words_by_lang = {}
    for row in sample_rows(samples)[1::2]:
        words_by_lang.setdefault(row["lang"], []).extend(
            filter(str.isalpha, row["text"].split()[:20])
        )
    return words_by_lang


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    expected_labels = np.zeros_like(potentials)
    expected_transitions = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.array(
            [
                potentials[positions, path].prod()
                * transitions[path[:-1], path[1:]].prod()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_labels[positions, path] += probability
            for pair in pairwise(path):
                expected_transitions[pair] += probability
    actual = ChainBatch(lengths).marginals(
        potentials, transitions, count_transitions=True
    )
    assert np.allclose(actual.labels, expected_labels) and np.allclose(
        actual.transitions, expected_transitions
    )


def test_predicts_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    rows = sample_rows(samples)
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in rows]
    predicted = collect_ordered(
        language_id(spark, str(samples / "sf0.01")), "held_out", "lang_pred", "score"
    )
    assert [flag for flag, _, _ in predicted] == held_out and all(
        0 <= score <= 1 for _, _, score in predicted
    )
    correct = [
        lang == row["lang"]
        for (flag, lang, _), row in zip(predicted, rows, strict=True)
        if flag
    ]
    assert sum(correct) >= 0.98 * len(correct)

    relabelled = [
        row | {"lang": "xx"} if flag else row
        for row, flag in zip(rows, held_out, strict=True)
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        collect_ordered(
            language_id(spark, str(tmp_path)), "held_out", "lang_pred", "score"
        )
        == predicted
    )


def test_sampling_selects_smallest_hashes_for_common_rare_and_duplicated_languages(
    spark,
):
    lang_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id < 9000 THEN 'common' ELSE 'repeated' END AS lang"
    labelled_df = spark.range(14_000).selectExpr(
        "'abcdef' AS text", lang_expr, "xxhash64(least(id, 9001)) AS draw"
    )
    hashes_by_lang = {}
    for row in labelled_df.distinct().collect():
        hashes_by_lang.setdefault(row.lang, []).append(row.draw)
    excerpts = sample_excerpts(
        labelled_df, per_language=5, max_docs=100, excerpt_chars=4
    ).collect()
    assert {(row.lang, row.draw) for row in excerpts} == {
        (lang, hash_value)
        for lang, hashes in hashes_by_lang.items()
        for hash_value in sorted(hashes)[:5]
    }
    assert len(excerpts) == 10 and {row.text for row in excerpts} <= {
        "abcd",
        "bcde",
        "cdef",
    }


def test_splits_code_switched_text_into_language_spans(spark, model, unseen):
    segments = [("de", 30), ("en", 8), ("fr", 15), ("es", 12)]
    text = " 42 ".join(" ".join(unseen[lang][:length]) for lang, length in segments)
    [(lang, score, spans)] = collect_ordered(
        identify_languages(documents(spark, [text]), model),
        "lang_pred",
        "score",
        "spans",
    )
    assert lang == "de" and score == pytest.approx(30 / 65, abs=0.05)
    assert [span["lang"] for span in spans] == [lang for lang, _ in segments]
    assert [span["first_word"] for span in spans] == pytest.approx(
        [0, 30, 38, 53], abs=1
    )
    assert sum(span["n_words"] for span in spans) == 65


def test_learned_transitions_disambiguate_shared_word(model, unseen):
    texts = [
        " ".join([*unseen[lang][:5], "la", *unseen[lang][5:10]])
        for lang in ("es", "fr")
    ]
    probabilities, offsets = model.label_words(pa.array(texts))
    assert [
        model.languages[label]
        for label in probabilities[offsets[:-1] + 5].argmax(axis=1)
    ] == ["es", "fr"]


def test_long_text_is_scored_without_truncation(spark, model, unseen):
    text = " ".join(unseen["en"][:500] * 40 + unseen["fr"][:500] * 60)
    [(lang, score)] = collect_ordered(
        identify_languages(documents(spark, [text]), model), "lang_pred", "score"
    )
    assert (lang, score) == ("fr", pytest.approx(0.6, abs=0.05))


def test_predictions_match_brute_force(spark, model, unseen):
    rng = np.random.default_rng(2)
    short_words = [word for words in unseen.values() for word in words if len(word) < 4]
    texts = [" ".join(rng.choice(short_words, 1 + i % 5)) for i in range(25)]
    predicted = collect_ordered(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    for text, actual in zip(texts, predicted, strict=True):
        word_probs = model.label_words(pa.array(text.split()))[0].astype(float)
        lang_scores = np.zeros(len(model.languages))
        for path in map(list, product(range(len(lang_scores)), repeat=len(word_probs))):
            weight = word_probs[range(len(path)), path].prod() * np.exp(
                model.transitions[path[:-1], path[1:]].sum()
            )
            lang_scores += weight * np.bincount(path, minlength=len(lang_scores))
        assert actual == (
            model.languages[lang_scores.argmax()],
            pytest.approx(lang_scores.max() / lang_scores.sum(), abs=1e-4),
        )


def test_ties_are_broken_by_language_name(model):
    tied_model = copy.copy(model)
    tied_model.label_words = lambda texts: (
        np.array([[0.1, 0.4, 0.4, 0.1]]),
        np.array([0, 1]),
    )
    assert language._predict_language_batch(tied_model, pa.array(["word"]))[
        0
    ].to_pylist() == [sorted(model.languages)[1]]


def test_predictions_are_independent_of_batch_size(model, unseen, monkeypatch):
    texts = pa.array(
        [" ".join(words[:length]) for words in unseen.values() for length in (0, 5, 40)]
    )
    languages, scores, spans = language._predict_language_batch(model, texts)
    monkeypatch.setattr(language, "_BYTES_BY_LANGUAGES", 1_000)
    small_batch_result = [
        column.to_pylist() for column in language._predict_language_batch(model, texts)
    ]
    assert small_batch_result == [
        languages.to_pylist(),
        pytest.approx(scores.to_pylist()),
        spans.to_pylist(),
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 + 3.4 \u0301 😀", "中", "7x", "ǅ"]),
        "score",
        "spans",
    )
    predicted = collect_ordered(
        identify_languages(docs, model), "lang_pred", "score", "spans"
    )
    assert predicted[:4] == [("und", 0.0, [])] * 4
    assert all(lang in model.languages for lang, _, _ in predicted[4:])
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "training, wanted",
    [
        ([], "und"),
        ([(1, "word", None), (2, None, "en"), (3, "7", "de")], "und"),
        ([(None, "word", "en")] * 2, "en"),
    ],
)
def test_fit_handles_empty_or_minimal_training_data(spark, training, wanted):
    model = fit_language_model(
        with_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, training), "draw", "rank"
        )
    )
    assert collect_ordered(
        identify_languages(documents(spark, ["some text"]), model), "lang_pred"
    ) == [wanted]


def test_filter_keeps_high_confidence_texts_in_requested_languages(
    spark, model, unseen
):
    english, german, french = (
        " ".join(unseen[lang][:40]) for lang in ("en", "de", "fr")
    )
    input_rows = [
        (1, english, None),
        (1, english, None),
        (None, german, "en"),
        (3, f"{english} {german} {french}", "en"),
        (4, None, "en"),
    ]
    docs = with_conflicting_columns(
        frame(spark, LABELLED_SCHEMA, input_rows), "score", "lang_pred", "doc"
    )
    assert filter_languages(docs, model).columns == docs.columns
    assert collect_rows(filter_languages(docs, model), "doc_id", "score") == multiset(
        *[(1, "clutter")] * 2, (None, "clutter")
    )
    assert collect_rows(
        filter_languages(docs, model, languages=["de"]), "doc_id"
    ) == multiset((None,))
