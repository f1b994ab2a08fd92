"""SentencePiece encoding and decoding using batched Viterbi search.

Unigram models use the path with the highest total piece score. BPE scores are merge ranks, which cannot
be meaningfully summed, so for BPE the same search only allows valid pairs of adjacent pieces. Both
produce the same ids as the ``sentencepiece`` library, which is only used here to read the model file and
normalise text.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from plumbline.llm.lattice import UNKNOWN, Lattice, backtrack_piece_ends
from plumbline.llm.merges import MergeRules
from plumbline.llm.words import (
    ASCII_LETTERS,
    ASCII_SPACE,
    WordCache,
    as_lists,
    code_points,
    lengths_to_offsets,
    string_parts,
)
from plumbline.llm.workers import map_column, sanitize_text

_SPACE_MARK = "▁"

# Protobuf field numbers and enum values of the model file format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX, _TRIM_SPACES = 3, 3, 24, 3, 4
_NORMAL_PIECE, _USER_PIECE, _UNUSED_PIECE = 1, 4, 5
_UNIGRAM, _BYTE_PAIR = 1, 2

# Unigram models score an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Each invalid UTF-8 byte decodes to one replacement character. One byte that UTF-8 never uses is
# reserved as a sentinel for a control id that interrupts byte pieces, and decodes to an empty string.
_BREAK_BYTE = 0xFF
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
) | {0xDC00 + _BREAK_BYTE: ""}


class PieceModel:
    """A batch tokenizer for a unigram or BPE model file. User-defined pieces are not supported."""

    def __init__(self, model_path: str) -> None:
        model_bytes = Path(model_path).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=model_bytes)
        fields = list(_fields(model_bytes))
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        piece_types = [
            dict(_fields(payload)).get(_PIECE_TYPE, _NORMAL_PIECE)
            for field_number, payload in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type > _BYTE_PAIR
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or {_USER_PIECE, _UNUSED_PIECE} & set(piece_types)
        ):
            raise ValueError(
                "only unigram and byte-pair models with leading spaces and plain pieces are supported"
            )

        ids = list(range(len(piece_types)))
        texts = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        scores = processor.get_score(ids)
        pieces = {
            piece_id: texts[piece_id]
            for piece_id in ids
            if piece_types[piece_id] == _NORMAL_PIECE
        }
        merges = (
            MergeRules(texts, _merge_ranks(pieces, scores))
            if model_type == _BYTE_PAIR
            else None
        )
        self._lattice = Lattice(
            pieces,
            scores,
            merges,
            min(scores[piece_id] for piece_id in pieces) - _UNKNOWN_PENALTY,
        )
        self._memo = _build_word_cache(pieces)

        id_to_byte = {
            piece_id: int(texts[piece_id][1:-1], 16)
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        self._byte_ids = np.array(sorted(id_to_byte, key=id_to_byte.get), np.int32)
        self._unknown_id = processor.unk_id()
        surfaces = {piece_id: text.encode() for piece_id, text in pieces.items()}
        surfaces |= {
            piece_id: bytes([min(byte, _BREAK_BYTE - 1)])
            for piece_id, byte in id_to_byte.items()
        }
        surfaces[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        self._surfaces = pa.array(
            [*(surfaces.get(piece_id, b"") for piece_id in ids), bytes([_BREAK_BYTE])],
            pa.binary(),
        )
        self._is_byte = np.isin(ids, self._byte_ids)
        self._is_control = ~np.isin(ids, list(surfaces))

        # Decoding strips the first word's leading space and, if the model trims whitespace, any spaces before it.
        trim_spaces = normalizer_spec.get(_TRIM_SPACES, True)
        strip_prefix = trim_spaces or normalizer_spec.get(_DUMMY_PREFIX, True)
        self._opens_word = np.array(
            [
                strip_prefix and pieces.get(piece_id, "").startswith(" ")
                for piece_id in ids
            ],
            bool,
        )
        self._opens_text = ~self._is_control & [
            not trim_spaces or text != " " for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return self._memo.expand(pa.array(normalized, pa.string()), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols, offsets = code_points(words)
        paths = self._lattice.best_paths(symbols, offsets)
        ends = backtrack_piece_ends(paths, offsets)
        ids = paths.pieces[ends]
        word_offsets = np.searchsorted(ends, offsets)
        is_unknown = ids == UNKNOWN
        repeats = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            unknown_symbols = symbols[ends[is_unknown]]
            repeats[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_symbols, side="right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(
                    unknown_symbols.tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        else:
            repeats[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            repeats[word_offsets[:-1]] = 1
            fallback_ids = self._unknown_id
        ids = np.repeat(ids, repeats)
        ids[ids == UNKNOWN] = fallback_ids
        return as_lists(ids, lengths_to_offsets(repeats)[word_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids >= 0) & (ids < len(self._is_byte)), ids, self._unknown_id)
        is_break = self._is_control[ids] & np.roll(self._is_byte[ids], 1)
        data, byte_offsets = string_parts(
            self._surfaces.take(np.where(is_break, len(self._is_byte), ids))
        )
        start_candidates = np.flatnonzero(self._opens_text[ids])
        start_offsets = np.append(
            byte_offsets[start_candidates] + self._opens_word[ids[start_candidates]],
            len(data),
        )
        starts = start_offsets[np.searchsorted(start_candidates, offsets[:-1])]
        ends = byte_offsets[offsets[1:]]
        return pa.array(
            [
                _decode_utf8_lossy(data[start:end].tobytes())
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def encoded(self, texts: pa.Array) -> list[pa.Array]:
        """Return the output columns for :func:`encode_pieces`."""
        return [self.encode(texts)]

    def verified(self, texts: pa.Array) -> list[pa.Array]:
        """Return the output columns for :func:`encode_pieces` with ``verify=True``."""
        ids = self.encode(texts)
        return [ids, pc.equal(self.decode(ids), texts.cast(pa.string()))]

    def decoded(self, id_lists: pa.ListArray) -> list[pa.Array]:
        """Return the output columns for :func:`decode_pieces`."""
        return [self.decode(id_lists)]


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _merge_ranks(
    pieces: dict[int, str], scores: list[float]
) -> dict[tuple[str, str], float]:
    """Rank every pair of pieces whose concatenation is also a piece. Higher scores merge first."""
    vocabulary = set(pieces.values())
    return {
        (text[:split], text[split:]): -scores[piece_id]
        for piece_id, text in pieces.items()
        for split in range(1, len(text))
        if text[:split] in vocabulary and text[split:] in vocabulary
    }


def _build_word_cache(pieces: dict[int, str]) -> WordCache:
    """Build a word cache that splits texts only before known characters, at boundaries that no piece spans."""
    piece_bytes = {text.encode() for text in pieces.values()}
    bigrams = {
        text[split - 1 : split + 1]
        for text in piece_bytes
        for split in range(1, len(text))
    }

    def find_safe_delimiters(candidates: bytes, preceding_bytes: set[int]) -> bytes:
        unsafe_bytes = {second for first, second in bigrams if first in preceding_bytes}
        return bytes(
            byte
            for byte in candidates
            if bytes([byte]) in piece_bytes and byte not in unsafe_bytes
        )

    return WordCache(
        find_safe_delimiters(ASCII_SPACE, set(range(256)) - set(ASCII_SPACE)),
        find_safe_delimiters(b",.", set(ASCII_LETTERS)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field number and value in a protobuf message: an int for varints, bytes otherwise."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    verify: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Encode each document into a row of ``doc_id`` and ``ids``, without BOS/EOS tokens and without a shuffle.

    A null or empty text has no ids. With ``verify``, ``round_trip`` indicates whether the ids decode to
    exactly the original text. It is false when normalisation changes the text, as with a literal U+2581.

    Ties between unigram paths go to the path with the longer last piece, then the longer preceding piece,
    and so on. When two identical byte pairs overlap, the left one is merged.
    """
    model = PieceModel(model_path)
    encode_fn, extra_schema = (
        (model.verified, ", round_trip boolean") if verify else (model.encoded, "")
    )
    return map_column(
        docs,
        col(id_col).alias("doc_id"),
        sanitize_text(text_col),
        encode_fn,
        "ids array<int>" + extra_schema,
    )


def decode_pieces(
    encoded_df: DataFrame,
    model_path: str,
    *,
    id_col: str = "doc_id",
    ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of ids into a row of ``doc_id`` and ``text``.

    A null or empty list gives an empty string. Control ids are dropped, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes decode as U+FFFD.
    """
    ids = col(ids_col).cast("array<long>")
    return map_column(
        encoded_df,
        col(id_col).alias("doc_id"),
        ids,
        PieceModel(model_path).decoded,
        "text string",
    )
