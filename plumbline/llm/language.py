"""Word-level language identification, with per-language spans for code-switched text."""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from plumbline.llm.language_model import UNDETERMINED, LanguageModel
from plumbline.llm.words import as_lists
from plumbline.llm.workers import derived_column, map_column, sanitize_text
from plumbline.operators.ranking import top_n_per_group

_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"

# Oversampling factor and additive margin for the initial sample, which make a shortfall extremely unlikely.
_OVERDRAW, _SPARE = 2, 30

# Memory use scales with words times languages, so batches shrink as the number of languages grows.
_BYTES_BY_LANGUAGES = 16 * 1024 * 1024


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 300,
    max_docs: int = 5_000,
    excerpt_chars: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on a bounded sample of the rows that have a language label and at least one letter.

    At most ``docs_per_language`` documents per language and ``max_docs`` in total are sampled by hash from
    the whole table; duplicate rows count once. Each contributes an excerpt of ``excerpt_chars`` characters at a
    hash-derived offset. IDs are used only for sampling. If no rows qualify, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_text(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
        xxhash64(id_col, text_col).alias("draw"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = sample_excerpts(
        labelled_df, docs_per_language, max_docs, excerpt_chars
    ).collect()
    return LanguageModel([row.text for row in sample], [row.lang for row in sample])


def sample_excerpts(
    labelled_df: DataFrame, per_language: int, max_docs: int, excerpt_chars: int
) -> DataFrame:
    """Sample ``text`` excerpts from the rows with the smallest ``draw`` (a 64-bit hash) in each ``lang``.

    A first pass estimates each language's row count and derives a hash threshold that retains enough rows.
    Only those rows are shuffled and ranked, so task input size does not grow with the table. The sample is
    limited to ``max_docs`` languages, which bounds the broadcast size.
    """
    text, row_hash = col("text"), col("draw")
    fraction = (_OVERDRAW * per_language + _SPARE) / approx_count_distinct(row_hash)
    fractions_df = (
        labelled_df.groupBy("lang")
        .agg(fraction.alias("share"))
        .orderBy("lang")
        .limit(max_docs)
    )
    start = pmod(row_hash, greatest(length(text) - excerpt_chars + 1, lit(1))).cast(
        "int"
    )
    excerpts_df = (
        labelled_df.join(broadcast(fractions_df), "lang")
        .filter(row_hash / 2.0**64 + 0.5 <= col("share"))
        .select(
            text.substr(start + 1, lit(excerpt_chars)).alias("text"), "lang", row_hash
        )
        .distinct()
    )
    return (
        top_n_per_group(excerpts_df, ["lang"], [row_hash], per_language, "rank")
        .orderBy("rank", "lang")
        .limit(max_docs)
    )


def _predict_language_batch(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    if len(texts) > 1 and texts.nbytes * len(model.languages) > _BYTES_BY_LANGUAGES:
        halves = (
            _predict_language_batch(model, half)
            for half in (texts[: len(texts) // 2], texts[len(texts) // 2 :])
        )
        return [pa.concat_arrays(column) for column in zip(*halves, strict=True)]
    probabilities, offsets = model.label_words(texts)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    n_words = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    totals = np.stack(
        [np.bincount(text_ids, column, len(texts)) for column in probabilities.T]
    )
    predicted = np.where(n_words > 0, totals.argmax(axis=0), len(model.languages))
    scores = np.minimum(totals.max(axis=0) / np.maximum(n_words, 1), 1.0)

    labels = probabilities.argmax(axis=1)
    starts = np.flatnonzero(
        (np.diff(labels, prepend=-1) != 0) | (np.diff(text_ids, prepend=-1) != 0)
    )
    spans = pa.StructArray.from_arrays(
        [
            lang_codes.take(labels[starts]),
            starts - offsets[text_ids[starts]],
            np.diff(starts, append=len(labels)),
        ],
        ["lang", "first_word", "n_words"],
    )
    return [
        lang_codes.take(predicted),
        pa.array(scores),
        as_lists(spans, np.searchsorted(starts, offsets)),
    ]


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each document, predicted from its text alone.

    Forward-backward runs over all words of a text as one chain. ``lang_pred`` is the language with the
    highest expected fraction of the words, with ties broken by name, and ``score`` is that fraction.
    ``spans`` are runs of words with the same most likely language, counting only words that contain a letter.
    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0
    and no spans. Does not trigger a shuffle; the model (0.5 MB per language) is broadcast.
    """
    return map_column(
        docs,
        col(id_col).alias("doc_id"),
        sanitize_text(text_col),
        partial(_predict_language_batch, model),
        _OUTPUT_SCHEMA,
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all model languages) with a score of at
    least ``min_score``. The schema is unchanged. Rows whose text has no letters are dropped.
    """
    allowed_languages = sorted(model.languages if languages is None else languages)
    predicate = partial(
        _matches_language_filter,
        model,
        pa.array(allowed_languages, pa.string()),
        min_score,
    )
    return docs.filter(
        derived_column(docs.sparkSession, sanitize_text(text_col), predicate, "boolean")
    )


def _matches_language_filter(
    model: LanguageModel, languages: pa.Array, min_score: float, texts: pa.Array
) -> pa.Array:
    predicted, scores, _ = _predict_language_batch(model, texts)
    return pc.and_(pc.is_in(predicted, languages), pc.greater_equal(scores, min_score))
