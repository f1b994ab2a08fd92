"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumbline.llm.merges import BYTE_SYMBOLS
from plumbline.llm.words import WordCache, as_lists

# Two pre-tokenizers that split at every WordCache boundary: one keeps a word's leading space, one drops it.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_PRE_TOKENIZERS = [_BYTE_LEVEL | {"use_regex": True}]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# Normalizers that never operate across those word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Up to the end of Cyrillic, all recent Unicode versions agree on which characters are letters.
_MAX_STABLE_CHAR = chr(0x52F)


class Encoder:
    """Encodes texts to the same ids as the library, without added special tokens, truncation or padding.

    Tokenizers not known to encode words independently bypass the cache and encode whole texts, which is slower.
    """

    def __init__(self, tokenizer_path: str) -> None:
        content = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self._memo = WordCache() if encodes_words_independently(config) else None
        self._keeps_spaces = preserves_spaces(config)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo is None:
            return encode_each(self._text_ids, texts)
        return self._memo.expand(texts, partial(encode_each, self._word_encoder()))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Build a word encoder. An all-letter word is a single span, so it needs only the normalizer and the model."""
        normalizer = self._tokenizer.normalizer
        tokenize = self._tokenizer.model.tokenize
        normalize = str if normalizer is None else normalizer.normalize_str

        def encode_word(word: str) -> list[int]:
            normalized = normalize(word)
            stripped = normalized.removeprefix(" ")
            if not is_all_letters(stripped):
                return self._text_ids(word)
            span = normalized if self._keeps_spaces else stripped
            return [
                token.id
                for token in tokenize(
                    span.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                )
            ]

        return encode_word


def encodes_words_independently(config: dict) -> bool:
    """Return whether a tokenizer config is byte-level and never operates across :class:`WordCache` word boundaries."""
    return (
        _steps(config["pre_tokenizer"], "pretokenizers")
        in (_SPACE_PRESERVING_PRE_TOKENIZERS, _SPACE_DROPPING_PRE_TOKENIZERS)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and all(map(_is_boundary_safe_token, config["added_tokens"]))
    )


def preserves_spaces(config: dict) -> bool:
    """Return whether a word's leading space is encoded with it. Assumes :func:`encodes_words_independently`."""
    return (
        _steps(config["pre_tokenizer"], "pretokenizers")
        == _SPACE_PRESERVING_PRE_TOKENIZERS
    )


def is_all_letters(text: str) -> bool:
    """Return whether a text consists only of letters, regardless of the tokenizer's Unicode version."""
    return text.isalpha() and (text.isascii() or max(text) <= _MAX_STABLE_CHAR)


def encode_each(ids_of: Callable[[str], list[int]], texts: pa.Array) -> pa.ListArray:
    """Apply ``ids_of`` to each text and return the token ids as a list array."""
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids += ids_of(text)
        offsets.append(len(ids))
    return as_lists(np.array(ids, np.uint32), np.array(offsets))


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_boundary_safe_token(added: dict) -> bool:
    """Return whether an added token can neither span a word boundary nor occur inside an all-letter word."""
    content = added["content"]
    return not (
        added["rstrip"]
        or content.isalpha()
        or any(char.isspace() or char in ",." for char in content)
    )
