"""Test each corpus pipeline stage on synthetic cases, and the whole pipeline end to end."""

import pytest

import corpus_pipeline
from tests.helpers import frame, collect_rows
from tests.llm.corpus import make_prose, sample_rows, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_foreign_prose(n_words: int, seed: int, lang: str) -> str:
    """Generate synthetic non-English text containing a real stop word from ``lang``."""
    letters, stop_word = {"es": ("ñzíqbóyjxcvk", "los"), "de": ("äßüwöpfmlšžř", "und")}[
        lang
    ]
    words = (
        make_prose(n_words, seed)
        .translate(str.maketrans("theronaigdsu", letters))
        .split()
    )
    words[::4] = [stop_word] * len(words[::4])
    return " ".join(words)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark):
    clean_docs = {doc_id: (make_prose(90, doc_id), "en") for doc_id in range(10)}
    clean_docs |= {
        doc_id: (make_foreign_prose(90, doc_id, lang), lang)
        for doc_id, lang in enumerate(["es", "de"] * 5, 10)
    }
    clean_docs |= {
        20: (make_prose(30_000, 20), "en"),
        21: (make_prose(90, 21), None),
        None: (make_prose(90, 22), "en"),
    }
    dropped_by_stage = {
        "quality_rules": {
            30: (None, "en"),
            31: ("", None),
            32: ("the same thing " * 40, "en"),
        },
        "language_id": {
            40: (
                " ".join(
                    [
                        make_prose(60, 40),
                        make_foreign_prose(60, 41, "es"),
                        make_foreign_prose(60, 42, "de"),
                    ]
                ),
                None,
            )
        },
        "simhash_near_duplicates": {
            50: clean_docs[3],
            51: (clean_docs[20][0] + " and more", "en"),
        },
        "packing": {},
    }
    remaining = clean_docs | {
        doc_id: case
        for cases in dropped_by_stage.values()
        for doc_id, case in cases.items()
    }
    input_rows = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang) in remaining.items()
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, [*input_rows, input_rows[0]]),
        "kept",
        "score",
        "fingerprint",
        "row",
        "length",
    )
    input_dtypes = docs_df.dtypes
    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = spark.createDataFrame(stage(spark, docs_df, "unused").toArrow())
        remaining = remaining.keys() - dropped_by_stage[name].keys()
        assert {doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")} == remaining
        assert name == "packing" or docs_df.dtypes == input_dtypes
        remaining = dict.fromkeys(remaining)
    assert set(collect_rows(docs_df, "doc_id", "start").values()) == {1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_null_rows(spark, name, stage):
    assert stage(spark, frame(spark, DOCUMENTS_SCHEMA, []), "unused").count() == 0
    expected_count = {"quality_rules": 0, "simhash_near_duplicates": 1}.get(name, 2)
    assert (
        stage(
            spark, frame(spark, DOCUMENTS_SCHEMA, [(None,) * 5] * 2), "unused"
        ).count()
        == expected_count
    )


def test_pipeline_drops_duplicate_and_low_quality_docs_and_retains_most_others(
    spark, samples
):
    texts = [row["text"] for row in sample_rows(samples)]
    packed_texts = [
        texts[doc_id]
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, str(samples / "sf0.01")), "doc_id"
        )
    ]
    assert len(set(packed_texts)) == len(packed_texts)
    labelled_texts = [
        (texts[row["doc_id"]], row["quality"]) for row in sample_rows(samples, "labels")
    ]
    assert not any(
        text in packed_texts for text, quality in labelled_texts if quality == 0
    )
    is_retained = [
        text in packed_texts
        for text, quality in labelled_texts
        if quality == 1 and len(text.split()) >= 50
    ]
    assert sum(is_retained) >= 0.95 * len(is_retained)
