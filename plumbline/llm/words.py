"""Split batches of texts into words and cache a computed result per distinct word.

Words include their leading whitespace, so concatenating them reproduces the original text exactly.
"""

from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

ASCII_SPACE = b" \t\n\x0b\x0c\r"
ASCII_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_MARKERS = b"\xc2\x9a\x80\x81"

_CACHE_BYTES = 48 * 1024 * 1024
_CACHE_SLOTS = 3_000_000
_MAX_PROBES = 3


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, the inverse of :func:`as_lists`. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def string_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null texts, the inverse of :func:`as_strings`."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`string_parts`, but return code points and character offsets."""
    joined = string_parts(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(
    texts: pa.Array, spaces: bytes, marks: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offsets into that array.

    A word starts at a byte in ``spaces`` not preceded by whitespace, or a byte in ``marks`` preceded by
    an ASCII letter. No split is made after a byte that might end a multi-byte whitespace character.
    """
    data, offsets = string_parts(texts)
    maybe_space = bytes_isin(data, ASCII_SPACE).copy()
    maybe_space[1:] |= bytes_isin(data[:-1], _MULTIBYTE_SPACE_MARKERS) & (
        data[1:] >= 0x80
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = bytes_isin(data[1:], spaces) & ~maybe_space[:-1]
    is_boundary[1:-1] |= bytes_isin(data[1:], marks) & bytes_isin(
        data[:-1], ASCII_LETTERS
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return as_strings(data, word_offsets), np.searchsorted(word_offsets, offsets)


class _ByteStringBuffer:
    """An appendable list of byte strings backed by flat data and offset buffers. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets.frombytes(
            (len(self._data) + offsets[1:] * values.itemsize).astype(np.int32).tobytes()
        )
        self._data += values.tobytes()

    def truncate(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]


class WordCache:
    """Maps texts word by word to lists of values, caching the result for each word.

    Uses a hash table over flat buffers, a fifth of the size of a dict. Hits are verified by comparing
    the words. When full, it evicts the newest half of its entries, since frequent words appear early.
    """

    def __init__(
        self,
        spaces: bytes = ASCII_SPACE,
        marks: bytes = b",.",
        max_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._spaces = spaces
        self._marks = marks
        self._max_bytes = max_bytes
        self._words = _ByteStringBuffer()
        self._lists = _ByteStringBuffer()

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(_CACHE_SLOTS + _MAX_PROBES, np.int32)

    def expand(
        self, texts: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the concatenated per-word results for each text, calling ``compute`` on cache misses."""
        if self._words.nbytes + self._lists.nbytes > self._max_bytes:
            self._forget_from((len(self._words) + 1) // 2)
        words, text_offsets = split_words(texts, self._spaces, self._marks)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary())
        hashes = np.fromiter(
            map(xxh32_intdigest, distinct_words.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        entries = self._find(distinct_words, hashes % _CACHE_SLOTS)

        misses = np.flatnonzero(entries == 0)
        uncached_words = encoded.dictionary.take(misses)
        values, offsets = list_parts(compute(uncached_words))
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._words.extend(*string_parts(uncached_words))
        self._lists.extend(values, offsets)
        self._file(entries[misses], hashes[misses] % _CACHE_SLOTS)

        result_bytes, byte_offsets = string_parts(
            self._lists.take(entries[encoded.indices.to_numpy()])
        )
        return as_lists(
            result_bytes.view(values.dtype),
            byte_offsets[text_offsets] // values.itemsize,
        )

    def _find(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or 0 on a cache miss."""
        entries = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        for probe in range(_MAX_PROBES):
            candidates = self._table[slots[pending] + probe]
            is_match = pc.equal(
                self._words.take(candidates), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            entries[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match & (candidates != 0)]
        return entries

    def _file(self, entries: np.ndarray, slots: np.ndarray) -> None:
        """Insert entries by linear probing. A word with no free slot is recomputed on its next lookup."""
        for probe in range(_MAX_PROBES):
            is_free = self._table[slots + probe] == 0
            self._table[slots[is_free] + probe] = entries[is_free]
            is_pending = self._table[slots + probe] != entries
            entries = entries[is_pending]
            slots = slots[is_pending]

    def _forget_from(self, first_evicted: int) -> None:
        self._table[self._table >= first_evicted] = 0
        self._words.truncate(first_evicted)
        self._lists.truncate(first_evicted)
