"""Byte-pair encoding (BPE) and decoding of whole texts, producing the same ids as the ``tokenizers`` library.

Each pre-tokenized span starts as a doubly linked list of bytes. A priority queue holds the mergeable adjacent
pairs, ordered by rank and then position. Spans are processed in overlapping windows, so a multi-megabyte span
does not need an equally large queue. The window size does not affect the ids.

The library is used only for normalization and pre-tokenization, because its Unicode tables define those steps.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from plumbline.llm.encoder import (
    encode_each,
    is_all_letters,
    preserves_spaces,
    encodes_words_independently,
)
from plumbline.llm.merges import BYTE_SYMBOLS
from plumbline.llm.words import WordCache, as_lists, lengths_to_offsets
from plumbline.llm.workers import map_column, sanitize_text

_UNSUPPORTED_OPTIONS = ("continuing_subword_prefix", "ignore_merges")
_SYMBOL_TO_BYTE = {chr(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


class MergeTable:
    """Applies the ranked ``merges`` of a ``vocabulary`` to lists of token ids, ``window`` ids at a time."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        window: int = 1024,
    ) -> None:
        self._window = window
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocabulary[left + right] for left, right in merges]

    def apply(self, ids: Sequence[int]) -> list[int]:
        """Merge adjacent tokens until no merge rule applies."""
        symbols = self._merge(ids[: self._window])
        while len(symbols) < len(ids):
            self._merge_next_window(symbols, ids)
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_next_window(self, symbols: list[int | None], ids: Sequence[int]) -> None:
        """Extend ``symbols``, the merged prefix of ``ids``, in place by re-merging its tail with the next window.

        A symbol sequence is the correct encoding if and only if every adjacent pair is unchanged when re-encoded
        in isolation. So if the first re-merged symbol is unchanged, all earlier symbols remain valid; otherwise
        the overlap is doubled.
        """
        overlap = self._window // 32 + 1
        while True:
            start = max(len(symbols) - overlap, 0)
            while symbols[start] is None:
                start -= 1
            merged = self._merge(ids[start : len(symbols) + self._window])
            if start == 0 or merged[0] == symbols[start]:
                symbols[start:] = merged
                return
            overlap *= 2

    def _merge(self, ids: Sequence[int]) -> list[int | None]:
        """Return a list with each merged symbol at the position of its first id, and None at its other positions.

        ``pair_ranks`` holds the rank of the pair currently starting at each position. A queue entry with a
        different rank is stale, because one of its symbols was used in another merge, and is skipped.
        """
        get_rank = self._ranks.get
        merged_ids = self._products
        symbols = list(ids)
        end = len(ids)
        prev_positions = list(range(-1, end - 1))
        next_positions = list(range(1, end + 1))
        pair_ranks = [*map(get_rank, pairwise(symbols)), None]
        queue = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            if pair_ranks[pos] != rank:
                continue
            right_pos = next_positions[pos]
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            symbols[pos] = merged_id = merged_ids[rank]
            symbols[right_pos] = pair_ranks[right_pos] = pair_ranks[pos] = None
            next_positions[pos] = next_pos
            if next_pos < end:
                prev_positions[next_pos] = pos
                pair_ranks[pos] = rank = get_rank((merged_id, symbols[next_pos]))
                if rank is not None:
                    heappush(queue, (rank, pos))
            if prev_pos >= 0:
                pair_ranks[prev_pos] = rank = get_rank((symbols[prev_pos], merged_id))
                if rank is not None:
                    heappush(queue, (rank, prev_pos))
        return symbols


class BytePairEncoder:
    """Encodes texts using a tokenizer config. Each distinct word is encoded once per worker and cached."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        tokenizer = Tokenizer.from_str(json.dumps(config))
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merges)
        self._inner_ids = [vocabulary[chr(symbol)] for symbol in BYTE_SYMBOLS]
        self._final_ids = [vocabulary[chr(symbol) + suffix] for symbol in BYTE_SYMBOLS]
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._keeps_spaces = preserves_spaces(config)
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._memo.expand(texts, partial(encode_each, self._word_ids)).cast(
            pa.list_(pa.int32())
        )

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added_ids:
                ids.append(self._added_ids[part])
                continue
            for span in self._spans(part):
                ids += self._merges.apply(
                    [
                        *map(self._inner_ids.__getitem__, span[:-1]),
                        self._final_ids[span[-1]],
                    ]
                )
        return ids

    def _spans(self, text: str) -> Iterator[bytes]:
        """Normalize and pre-tokenize text into byte spans that merge independently. An all-letter word is one span."""
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        stripped = normalized.removeprefix(" ")
        if is_all_letters(stripped):
            yield (normalized if self._keeps_spaces else stripped).encode()
        else:
            yield from (
                _token_to_bytes(span)
                for span, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            )


class BytePairDecoder:
    """Decodes ids by concatenating their token strings, matching the tokenizer's own decoder.

    A byte-level decoder maps the tokens back to their original bytes. If the tokenizer has no
    decoder, the tokens are left unchanged and joined with spaces.
    """

    def __init__(self, config: dict, skip_special: bool = False) -> None:
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"a decoder of type {decoder_type} is not supported")
        id_to_token: dict[int, str | None] = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        for added in config["added_tokens"]:
            id_to_token[added["id"]] = (
                None if skip_special and added["special"] else added["content"]
            )
        to_bytes = _token_to_bytes if decoder_type else str.encode
        tokens = map(id_to_token.get, range(max(id_to_token) + 1))
        self._strings = pa.array(
            [None if token is None else to_bytes(token) for token in tokens],
            pa.binary(),
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        skipped = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = as_lists(
            tokens.drop_null(), offsets - np.searchsorted(skipped, offsets)
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(token_lists, self._separator).to_pylist()
        ]


def _token_to_bytes(string: str) -> bytes:
    """Convert a byte-level token to bytes, falling back to UTF-8 if it has characters outside the byte alphabet."""
    try:
        return bytes(map(_SYMBOL_TO_BYTE.__getitem__, string))
    except KeyError:
        return string.encode()


def load_tokenizer_config(tokenizer_path: str) -> dict:
    """Load a ``tokenizer.json``, rejecting configs for which the ids would differ from the library's."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["single_word"]
        or (token["normalized"] and config["normalizer"])
        for token in config["added_tokens"]
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, _UNSUPPORTED_OPTIONS)
    )
    if (
        not is_plain_bpe
        or has_unsupported_tokens
        or not encodes_words_independently(config)
    ):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level BPE tokenizer of a supported kind"
        )
    return config


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids`` and, if ``decode`` is set, the ``decoded`` text.

    No tokens are added or truncated; a special token's string inside a text is encoded as that token. When two
    identical pairs overlap, the left one is merged. A null or empty text has no ids. Requires no shuffle.
    """
    config = load_tokenizer_config(tokenizer_path)
    batch_fn = partial(
        _encode_batch,
        BytePairEncoder(config),
        BytePairDecoder(config) if decode else None,
    )
    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_column(
        docs,
        col(id_col).alias("doc_id"),
        sanitize_text(text_col),
        batch_fn,
        output_schema,
    )


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str,
    *,
    skip_special: bool = False,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each list of token ids, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped, as are
    special tokens if ``skip_special`` is set.
    """
    decoder = BytePairDecoder(load_tokenizer_config(tokenizer_path), skip_special)
    key = col(id_col).alias("doc_id")
    ids = col(ids_col).cast("array<long>")
    return map_column(encoded, key, ids, partial(_decode_batch, decoder), "text string")


def _encode_batch(
    encoder: BytePairEncoder, decoder: BytePairDecoder | None, texts: pa.Array
) -> list:
    ids = encoder.encode(texts)
    return [ids, decoder.decode(ids)] if decoder else [ids]


def _decode_batch(decoder: BytePairDecoder, id_lists: pa.ListArray) -> list:
    return [decoder.decode(id_lists)]
