"""A document-sharded inverted index, built within each partition to avoid shuffling text.

A term is a maximal run of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.

The index has one row per shard and term. ``places`` holds the sorted shard-local positions of the documents
containing the term, and ``counts`` the term frequency in each. ``n_docs`` is the document frequency and ``n_terms``
the sum of the counts. The :data:`WHOLE_TEXT` row lists the shard's sorted ``doc_ids`` and counts all their terms.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh64_intdigest

from plumbline.llm.words import as_lists, as_strings, lengths_to_offsets, string_parts
from plumbline.llm.workers import map_slices, sanitize_text

WHOLE_TEXT = ""
PLACE, COUNT = np.dtype("<u2"), np.dtype("<u4")
MAX_SHARD_DOCS = 1 << 16

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maps term bytes to their normalised form and delimiters to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_INDEX_SCHEMA = (
    "shard long, term string, n_docs long, n_terms long, places binary, counts binary"
)
_MAX_SHARD_POSTINGS = 1 << 21
_TERM_FILTER_SLOTS = 1 << 22
_SPARK_HASH_SEED = 42


def extract_terms(text: Column) -> Column:
    """Split a text into terms, preserving order and duplicates."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_TERM_PATTERN),
        0,
    )


def build_term_filter(terms: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter on ``term`` so that indexing can skip most other terms.

    False positives are indexed unnecessarily but do not affect results.
    """
    slots = terms.select(
        pmod(xxhash64("term"), lit(_TERM_FILTER_SLOTS)).cast("int")
    ).distinct()
    term_filter = np.zeros(_TERM_FILTER_SLOTS, bool)
    term_filter[slots.toArrow().column(0).to_numpy()] = True
    return term_filter


class _IndexSegment(NamedTuple):
    """Ids and lengths for a batch of documents, with postings that index into ``doc_ids`` and ``terms``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    posted_terms: np.ndarray
    posted_docs: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Indexer:
    """Builds index shards from a task's batches of ids and texts."""

    sieve: np.ndarray | None
    shard_docs: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, segments in enumerate(self._fill_shards(batches)):
            yield _build_shard_batch(
                TaskContext.get().partitionId() << 32 | shard_index, segments
            )

    def _fill_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[_IndexSegment]]:
        segments, n_docs, n_postings = [], 0, 0
        for batch in batches:
            while len(batch):
                segments.append(
                    self._invert(*batch.slice(0, self.shard_docs - n_docs).columns)
                )
                batch = batch.slice(len(segments[-1].lengths))
                n_docs = n_docs + len(segments[-1].lengths)
                n_postings = n_postings + len(segments[-1].counts)
                if n_docs == self.shard_docs or n_postings >= _MAX_SHARD_POSTINGS:
                    yield segments
                    segments, n_docs, n_postings = [], 0, 0
        if segments:
            yield segments

    def _invert(self, doc_ids: pa.Array, texts: pa.Array) -> _IndexSegment:
        tokens, lengths = _split_terms(texts)
        encoded = tokens.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        terms = encoded.dictionary
        term_mask = np.ones(len(terms), bool)
        if self.sieve is not None:
            term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                (xxh64_intdigest(term, _SPARK_HASH_SEED) for term in term_bytes),
                np.uint64,
            )
            term_mask = self.sieve[hashes % len(self.sieve)]
        token_mask = term_mask[term_ids]
        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        new_term_ids = np.cumsum(term_mask) - 1
        posting_keys, counts = np.unique(
            new_term_ids[term_ids[token_mask]] * len(texts) + doc_indices[token_mask],
            return_counts=True,
        )
        posted_terms, posted_docs = (
            indices.astype(np.int32) for indices in np.divmod(posting_keys, len(texts))
        )
        # Copy the ids, since a view would keep the whole batch of texts in memory.
        doc_ids_copy = doc_ids.take(np.arange(len(texts)))
        return _IndexSegment(
            doc_ids_copy,
            lengths,
            terms.filter(term_mask),
            posted_terms,
            posted_docs,
            counts.astype(COUNT),
        )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts as :func:`extract_terms` does, returning the flattened terms and the term count per text."""
    data, offsets = string_parts(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_term = normalized != 0
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[:-1] & in_term[1:]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    return as_strings(normalized[in_term], lengths_to_offsets(ends - starts)), np.diff(
        np.searchsorted(starts, offsets)
    )


def _build_shard_batch(shard_id: int, segments: list[_IndexSegment]) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([segment.doc_ids for segment in segments])
    doc_order = pc.sort_indices(doc_ids).to_numpy()
    doc_positions = np.argsort(doc_order)
    vocabulary = pa.concat_arrays(
        [pa.array([WHOLE_TEXT]), *(segment.terms for segment in segments)]
    ).dictionary_encode()
    term_ids = vocabulary.indices.to_numpy().astype(np.int64)
    n_rows = len(vocabulary.dictionary)

    keys = []
    counts = []
    doc_offset = 0
    term_offset = 1
    for segment in segments:
        positions = doc_positions[doc_offset : doc_offset + len(segment.lengths)]
        keys += [
            positions,
            term_ids[term_offset + segment.posted_terms] * MAX_SHARD_DOCS
            + positions[segment.posted_docs],
        ]
        counts += [segment.lengths.astype(COUNT), segment.counts]
        doc_offset = doc_offset + len(segment.lengths)
        term_offset = term_offset + len(segment.terms)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    bounds = np.searchsorted(keys, np.arange(n_rows + 1) * MAX_SHARD_DOCS)

    def serialize_by_term(values: np.ndarray) -> pa.Array:
        return as_strings(values.view(np.uint8), bounds * values.itemsize, pa.binary())

    return pa.record_batch(
        {
            "shard": np.full(n_rows, shard_id),
            "term": vocabulary.dictionary,
            "n_docs": np.add.reduceat(counts > 0, bounds[:-1], dtype=np.int64),
            "n_terms": np.add.reduceat(counts, bounds[:-1], dtype=np.int64),
            "places": serialize_by_term((keys % MAX_SHARD_DOCS).astype(PLACE)),
            "counts": serialize_by_term(counts),
            "doc_ids": as_lists(
                doc_ids.take(doc_order),
                np.minimum(np.arange(n_rows + 1), 1) * len(doc_ids),
            ),
        }
    )


def index_documents(
    docs: DataFrame,
    term_filter: np.ndarray | None = None,
    *,
    shard_docs: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index of ``docs``, optionally restricted by a filter from :func:`build_term_filter`.

    Materialise the index before searching it. A shard is flushed at ``shard_docs`` documents or about two million
    postings, which bounds the posting list of even the most frequent term. Each row is indexed as a separate
    document, without deduplication.
    """
    if not 1 <= shard_docs <= MAX_SHARD_DOCS:
        raise ValueError(f"shard_docs must lie between 1 and {MAX_SHARD_DOCS}")
    input_df = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    schema = StructType.fromDDL(_INDEX_SCHEMA).add(
        "doc_ids", ArrayType(input_df.schema["doc_id"].dataType)
    )
    return map_slices(input_df, _Indexer(term_filter, shard_docs), schema)
