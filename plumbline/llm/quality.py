"""Rule-based text quality: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

from plumbline.functions.logic import all_matching_labels
from plumbline.llm.allotment import flatten_row_struct


class Rule(NamedTuple):
    """A quality rule, violated when ``count`` (divided by ``per``, if given) is out of bounds.

    Both are keys of :data:`COUNTS`. The bounds are inclusive, and a zero denominator is never a violation.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_stop_words": "stop words, as listed or capitalised",
    "n_letter_words": "words with a letter",
    "n_repeat_words": "words inside a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", maximum=0.5),
    Rule("word_length", "word_chars", "n_words", minimum=3, maximum=12),
    Rule("symbols", "n_symbols", "n_words", maximum=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", minimum=0.02),
    Rule("few_letters", "n_letter_words", "n_words", minimum=0.7),
    Rule("repeated_lines", "n_dup_lines", "n_lines", maximum=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", maximum=0.3),
)

# The most common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pour que qui sur un une
    al con del el es las lo los no para por se una y
    """.split())

_WHITESPACE = " \t\n\x0b\x0c\r"
_WINDOW_WORDS = 3
_HALF_BITS = 32


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`COUNTS` columns, the ``broken_rules`` names and a ``kept`` flag for rows that pass every rule.

    A null or blank text has all counts 0 and is therefore too short. Each text is evaluated independently
    and in full, in ``O(n log n)`` time for ``n`` words, without a shuffle. Input columns are preserved
    unless a new column has the same name. For other languages, pass their ``stop_words``.
    """
    counts_df = _count(
        docs.select(struct("*").alias("row")), col("row")[text_col], stop_words
    )
    violations = (
        all_matching_labels({rule.name: _violates_rule(rule) for rule in rules})
        if rules
        else array()
    )
    return flatten_row_struct(
        counts_df,
        **{name: col(name) for name in COUNTS},
        broken_rules=violations.cast("array<string>"),
        kept=size(violations) == 0,
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with the same columns as ``docs``."""
    wrapped_df = docs.select(struct("*").alias("doc"), col(text_col).alias("text"))
    return (
        evaluate_quality(wrapped_df, rules, stop_words=stop_words)
        .filter("kept")
        .select("doc.*")
    )


def _violates_rule(rule: Rule) -> Column:
    if unknown := {rule.count, rule.per} - {*COUNTS, None}:
        raise ValueError(
            f"rule {rule.name} names unknown counts: {', '.join(sorted(unknown))}"
        )
    value = try_divide(rule.count, rule.per) if rule.per else col(rule.count)
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _count(rows: DataFrame, text: Column, stop_words: Collection[str]) -> DataFrame:
    """Compute the :data:`COUNTS` columns for ``text``, preserving the ``row`` column."""
    text = coalesce(text.cast("string"), lit(""))
    words, lines = col("words"), col("lines")
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    tokenized_df = _evaluate_once(
        rows,
        words=array_remove(split(text, f"[{_WHITESPACE}]"), ""),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_letter_words": size(F.filter(words, _has_letter)),
        "n_repeat_words": _count_words_in_repeats(col("sorted_suspects")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    # Sorting integers is far cheaper than sorting phrases, so use hashes to select candidates for exact
    # comparison. The sorts are separate steps because Spark codegen only supports expressions without lambdas.
    ngrams_df = _evaluate_once(tokenized_df, hashes=_hashed_windows(words))
    ngrams_df = _evaluate_once(ngrams_df, sorted_hashes=sort_array("hashes"))
    ngrams_df = _evaluate_once(
        ngrams_df, suspects=_candidate_repeat_windows(words, col("sorted_hashes"))
    )
    ngrams_df = _evaluate_once(ngrams_df, sorted_suspects=sort_array("suspects"))
    return _evaluate_once(
        ngrams_df, **{name: count.cast("long") for name, count in counts.items()}
    )


def _evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer cannot inline.

    Predicate pushdown inlines a plain projection's expressions into later filters, which would
    split and sort a text again for each word. A single-row generator blocks the pushdown.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def _has_letter(word: Column) -> Column:
    """Check whether a word contains a letter. The range check short-circuits the regex for most words."""
    return word.between("a", "z") | word.rlike(r"\p{L}")


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin("-", "*", "•", "‣", "◦")


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _hashed_windows(words: Column) -> Column:
    """Encode each three-word window as a long: its hash in the high 32 bits and its start index in the low 32."""

    def hash_window(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window(words, start)), _HALF_BITS).bitwiseOR(start)

    return transform(
        F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))),
        hash_window,
    )


def _candidate_repeat_windows(words: Column, sorted_hashes: Column) -> Column:
    """Return the ``phrase`` and ``start`` of each window that shares its hash with another."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _HALF_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *_window(words, start)).alias("phrase"), start.alias("start")
        )

    return transform(
        _elements_with_duplicate_keys(
            sorted_hashes, lambda packed: shiftright(packed, _HALF_BITS)
        ),
        unpack_window,
    )


def _count_words_in_repeats(sorted_candidates: Column) -> Column:
    starts = _elements_with_duplicate_keys(
        sorted_candidates, lambda window: window.phrase
    ).start
    word_indices = transform(
        starts,
        lambda start: array(*[start + offset for offset in range(_WINDOW_WORDS)]),
    )
    return size(array_distinct(flatten(word_indices)))


def _window(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]


def _elements_with_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def has_duplicate_key(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(get(sorted_array, index - 1)), key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, has_duplicate_key)
