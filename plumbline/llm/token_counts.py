"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Of all tokens ending at a given byte, exactly one can follow the last token of the preceding prefix.
So ``count[end] = count[end - len(token)] + 1``, and a single pass computes the token count each
prefix would have if encoded on its own. Budget checks and truncation then become lookups.
Counts are not monotonic: an extra character can complete a longer token.
"""

import json
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from plumbline.functions.logic import ColumnOrName, column
from plumbline.llm.lattice import Lattice
from plumbline.llm.merges import BYTE_SYMBOLS, MergeRules
from plumbline.llm.words import (
    WordCache,
    as_lists,
    list_parts,
    lengths_to_offsets,
    string_parts,
)
from plumbline.llm.workers import map_column, sanitize_text

# The pattern byte-level tokenizers use to split text into independently encoded spans.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Outside Latin, Greek, Cyrillic and punctuation, letter classification depends on the Unicode version.
# Such text falls back to the slower pre-tokenizer from the tokenizers library.
_FALLBACK_CHAR_PATTERN = regex.compile(r"[^\x00-\u052F\u2000-\u205F]")
_BYTE_LEVEL_PRETOKENIZER = ByteLevel(add_prefix_space=False)

# Truncating a text right after one of these matches changes how it is pre-tokenized.
_UNSTABLE_BOUNDARY_PATTERN = regex.compile(r"\s\s(?=\S)|'[rvl](?=[el])")


class PrefixTokenCounter:
    """Matches the ``tokenizers`` library's counts for a tokenizer file; each special token counts as one."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _require_byte_level_bpe(config)
        tokens = list(config["model"]["vocab"])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        rules = MergeRules(
            tokens, {tuple(merge): rank for rank, merge in enumerate(merges)}
        )
        self._lattice = Lattice(dict(enumerate(tokens)), np.zeros(len(tokens)), rules)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = pa.array(special_tokens, pa.string())
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._memo = WordCache()

    def prefix_counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of the first 1, 2, ... characters of each text."""
        deltas, offsets = list_parts(self._memo.expand(texts, self._word_steps))
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=cumulative[1:])
        return as_lists(
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _word_steps(self, words: pa.Array) -> pa.ListArray:
        """Return the per-character token count deltas of each word."""
        word_list = words.to_pylist()
        joined = "".join(word_list)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        cumulative, span_offsets = self._running_counts(word_list)

        # Where truncation changes pre-tokenization, only the last two spans differ, so recount just that tail.
        unstable_ends = [
            match.end() for match in _UNSTABLE_BOUNDARY_PATTERN.finditer(joined)
        ]
        unstable_ends += [
            end
            for match in self._special.finditer(joined)
            for end in range(match.start() + 1, match.end())
        ]
        if unstable_ends:
            ends = np.array(unstable_ends)
            prev_spans = np.maximum(np.searchsorted(span_offsets, ends) - 2, 0)
            starts = np.maximum(
                span_offsets[prev_spans],
                word_offsets[np.searchsorted(word_offsets, ends) - 1],
            )
            tail_counts, _ = self._running_counts(
                [joined[start:end] for start, end in zip(starts, ends, strict=True)]
            )
            cumulative[ends] = cumulative[starts] + np.diff(
                tail_counts[lengths_to_offsets(ends - starts)]
            )
        return as_lists(pa.array(np.diff(cumulative)).cast(pa.int16()), word_offsets)

    def _running_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative token counts after 0, 1, ... characters of the concatenated texts, and span offsets."""
        joined = "".join(texts)
        pretokenize = (
            self._spans
            if self._special.search(joined) or _FALLBACK_CHAR_PATTERN.search(joined)
            else _PRETOKENIZE_PATTERN.findall
        )
        spans = pa.array(
            list(chain.from_iterable(map(pretokenize, texts))), pa.string()
        )
        data, offsets = string_parts(spans)
        counts = self._lattice.best_paths(np.take(BYTE_SYMBOLS, data), offsets).counts
        last_bytes = offsets[1:] - 1
        counts[
            last_bytes[pc.is_in(spans, self._specials).to_numpy(zero_copy_only=False)]
        ] = 1
        counts_by_byte = np.append(
            0,
            counts
            + np.repeat(lengths_to_offsets(counts[last_bytes])[:-1], np.diff(offsets)),
        )
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        return counts_by_byte[is_char_boundary], lengths_to_offsets(
            pc.utf8_length(spans).to_numpy()
        )

    def _spans(self, text: str) -> list[str]:
        spans, offset = [], 0
        while match := self._special.search(text, offset):
            spans += [*_pretokenize_with_regex(text[offset : match.start()]), match[0]]
            offset = match.end()
        return spans + _pretokenize_with_regex(text[offset:])


def _pretokenize_with_regex(text: str) -> list[str]:
    if _FALLBACK_CHAR_PATTERN.search(text):
        return [
            text[start:end]
            for _, (start, end) in _BYTE_LEVEL_PRETOKENIZER.pre_tokenize_str(text)
        ]
    return _PRETOKENIZE_PATTERN.findall(text)


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens_supported = all(
        regex.fullmatch(r"[<\[][^\s,.<\[\]>]+[\]>]", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or not special_tokens_supported
    ):
        raise ValueError(
            "prefix counts need a plain byte-level BPE tokenizer with bracketed special tokens"
        )


class _BatchTokenCounter:
    def __init__(
        self, counter: PrefixTokenCounter, budgets: Sequence[int], keep_prefixes: bool
    ) -> None:
        self._counter = counter
        self._budgets = budgets
        self._keep_prefixes = keep_prefixes

    def __call__(self, texts: pa.Array) -> list:
        prefix_counts = self._counter.prefix_counts(texts)
        flat_counts, offsets = list_parts(prefix_counts)
        counts_per_text = np.split(flat_counts, offsets[1:-1])
        totals = [int(counts[-1]) if len(counts) else 0 for counts in counts_per_text]
        prefix_lengths = [
            [_longest_prefix_within_budget(counts, budget) for budget in self._budgets]
            for counts in counts_per_text
        ]
        return [pc.binary_length(texts), totals, prefix_lengths] + [
            prefix_counts
        ] * self._keep_prefixes


def _longest_prefix_within_budget(prefix_counts: np.ndarray, budget: int) -> int:
    return (prefix_counts <= budget).tobytes().rfind(True) + 1


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars``.

    ``fitting_chars`` holds the length of the longest prefix within each of the token ``budgets``.
    ``keep_prefixes`` adds a ``prefix_tokens`` column with one prefix count per character; persist it
    for later use with :func:`tokens_in_prefix` and :func:`truncate`.

    BOS and EOS tokens are not counted. Null or empty text yields zeros and an empty ``prefix_tokens``.
    Rows are processed independently, without a shuffle.
    """
    output_ddl = "n_bytes long, n_tokens long, fitting_chars array<long>"
    transform = _BatchTokenCounter(
        PrefixTokenCounter(tokenizer_path), budgets, keep_prefixes
    )
    output_ddl += ", prefix_tokens array<int>" * keep_prefixes
    return map_column(
        docs_df,
        col(id_col).alias("doc_id"),
        sanitize_text(text_col),
        transform,
        output_ddl,
    )


def tokens_in_prefix(prefix_tokens: ColumnOrName, n_chars: Column | int) -> Column:
    """Return the token count of a text's first ``n_chars`` characters, using precomputed prefix counts."""
    counts = column(prefix_tokens)
    return coalesce(
        get(counts, (least(lit(n_chars), size(counts)) - 1).cast("int")), lit(0)
    )


def truncate(
    text: ColumnOrName, prefix_tokens: ColumnOrName, budget: Column | int
) -> Column:
    """Return the longest prefix of a text with at most ``budget`` tokens, using precomputed prefix counts."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: when(count <= budget, index + 1)
    )
    return left(text, coalesce(array_max(valid_lengths), lit(0)))
