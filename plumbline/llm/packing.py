"""Sequence packing: split documents into pieces, assign them to training sequences, and concatenate them.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from plumbline.llm.allotment import allocate_by_rank, flatten_row_struct
from plumbline.llm.encoder import Encoder
from plumbline.llm.packing_plan import (
    PackingStrategy,
    unpack_emptiest_sequences,
    plan_packing,
)
from plumbline.llm.words import as_lists, as_strings, list_parts, lengths_to_offsets
from plumbline.llm.workers import map_column, sanitize_text

_TOKEN_ID_DTYPE = np.dtype("<u4")


class SlotAllocation(NamedTuple):
    """The placement of ``count`` pieces of length ``group``, starting at rank ``first`` within that group.

    A slot is ``room`` tokens starting at ``offset`` in a sequence. The slots of ``sequences`` consecutive sequences,
    starting at ``first_sequence``, form one logical *region*. Pieces are laid out contiguously in it from position
    ``lead``. Tokens that fall outside either end of the region belong to another allocation.
    """

    group: int
    first: int
    count: int
    lead: int
    room: int
    offset: int
    first_sequence: int
    sequences: int


def _encode_and_split(
    encoder: Encoder, window: int, end_id: int, texts: pa.Array
) -> list:
    ids, offsets = list_parts(encoder.encode(texts))
    ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
    doc_tokens = np.diff(offsets) + 1
    n_pieces = -(-doc_tokens // window)
    lengths = np.full(n_pieces.sum(), window)
    lengths[np.cumsum(n_pieces) - 1] = doc_tokens - (n_pieces - 1) * window
    pieces = as_strings(
        ids.view(np.uint8),
        lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
        pa.binary(),
    )
    return [doc_tokens, as_lists(pieces, lengths_to_offsets(n_pieces))]


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into full windows plus any remainder.

    Each row has ``doc_id``, ``start`` (the token offset within the document), ``length``, ``ids`` and the
    document's total ``doc_tokens``. Null or empty text produces one piece containing only ``end_id``.
    Documents that fit in the window are not split at this stage.
    """
    if window < 1:
        raise ValueError("window must be positive")
    encode_batch = partial(_encode_and_split, Encoder(tokenizer_path), window, end_id)
    output_schema = "doc_tokens long, pieces array<binary>"
    encoded = map_column(
        docs,
        col(id_col).alias("doc_id"),
        sanitize_text(text_col),
        encode_batch,
        output_schema,
    )
    return encoded.select(
        "doc_id", "doc_tokens", posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (col("number").cast("long") * window).alias("start"),
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
        "doc_tokens",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    window: int,
    depth: int = 3,
    max_padding: float = 1.0,
    all_ids: bool = True
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``start`` and a ``length`` between 1 and ``window``. It is read more than
    once, so pass a materialised table. Input columns are preserved unless they clash with the new ones. Pieces
    of equal length are assigned in hash order, which randomises the corpus; duplicate rows each get their own
    position. ``depth`` is the maximum number of pieces per solver combination; the greedy fill has no limit.

    Some lengths pack poorly, as in a corpus of uniform chunks. If packing whole pieces would leave a padding ratio
    above ``max_padding``, pieces from the emptiest sequences are split to fill the largest gaps in the others. Each
    part becomes a row with its own ``start``, ``length`` and, if that column exists, ``ids``. If ``all_ids`` is
    false, ``ids`` is set to null for lengths that are never split, which avoids shuffling those ids.

    Only the length histogram is collected to the driver. The broadcast plan has a few strategies per
    possible length, regardless of the number of pieces. The pieces are shuffled once.
    """
    histogram = dict(
        pieces.groupBy(coalesce("length", lit(0))).count().limit(window + 1).collect()
    )
    strategies, unpacked = unpack_emptiest_sequences(
        plan_packing(histogram, window, depth), window, max_padding
    )
    if not all_ids:
        pieces = pieces.withColumn(
            "ids", when(col("length").isin(list(unpacked)), col("ids"))
        )
    rows = pieces.select(
        struct("*").alias("row"),
        col("length").alias("group"),
        xxhash64("doc_id", "start").alias("ticket"),
    )
    return _split_across_sequences(
        allocate_by_rank(
            rows,
            list(_allocate_slots(strategies, unpacked, window)),
            SlotAllocation._fields,
        ),
        "ids" in pieces.columns,
    )


def _split_across_sequences(allocated: DataFrame, has_ids: bool) -> DataFrame:
    """Split each piece into one row per sequence that it overlaps in its :class:`SlotAllocation` region."""

    def get_slot_index(position: Column) -> Column:
        return call_function("div", position, slot_size)

    row = col("row")
    slot_size = col("room")
    slot_idx = col("lap")
    piece_start = col("lead") + col("turn") * col("group")
    piece_end = least(piece_start + col("group"), slot_size * col("sequences"))
    start = greatest(piece_start, slot_idx * slot_size)
    end = least(piece_end, (slot_idx + 1) * slot_size)
    part = row.withField("start", row["start"] + start - piece_start).withField(
        "length", end - start
    )
    if has_ids:
        byte_offset, n_bytes = (
            (n * _TOKEN_ID_DTYPE.itemsize).cast("int")
            for n in (start - piece_start, end - start)
        )
        part = part.withField("ids", substring(row["ids"], byte_offset + 1, n_bytes))
    parts = allocated.withColumn(
        "lap",
        explode(
            sequence(
                get_slot_index(greatest(piece_start, lit(0))),
                get_slot_index(piece_end - 1),
            )
        ),
    )
    placement = {
        "sequence_id": col("first_sequence") + slot_idx,
        "offset": col("offset") + start - slot_idx * slot_size,
    }
    return flatten_row_struct(parts.withColumn("row", part), **placement)


def _allocate_slots(
    strategies: Sequence[PackingStrategy], unpacked: Mapping[int, int], window: int
) -> Iterator[SlotAllocation]:
    """Allocate slots for each strategy's pieces, then place the ``unpacked`` pieces in the remaining gaps."""
    assigned: Counter[int] = Counter()
    sequence_id, gaps = 0, []
    for lengths, repeats in strategies:
        offset = 0
        for length, run in groupby(sorted(lengths, reverse=True)):
            n_pieces = len(list(run))
            yield SlotAllocation(
                length,
                assigned[length],
                n_pieces * repeats,
                0,
                n_pieces * length,
                offset,
                sequence_id,
                repeats,
            )
            assigned[length] += n_pieces * repeats
            offset += n_pieces * length
        gaps.append((window - offset, offset, sequence_id, repeats))
        sequence_id += repeats

    gaps.sort()
    region_offset = 0
    for length, count in unpacked.items():
        tokens_placed = 0
        while tokens_placed < length * count:
            gap_size, _, _, repeats = gaps[-1]
            n_tokens, (piece_idx, piece_offset) = min(
                length * count - tokens_placed, gap_size * repeats - region_offset
            ), divmod(tokens_placed, length)
            yield SlotAllocation(
                length,
                assigned[length] + piece_idx,
                -(-(piece_offset + n_tokens) // length),
                region_offset - piece_offset,
                *gaps[-1]
            )
            tokens_placed = tokens_placed + n_tokens
            region_offset = (region_offset + n_tokens) % (gap_size * repeats)
            if not region_offset:
                gaps.pop()


def assemble_sequences(
    packed_pieces: DataFrame, *, window: int, pad_id: int
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, ``ids`` padded to ``window``, and ``pieces``.

    ``pieces`` lists each piece's ``offset``, ``length``, ``doc_id`` and ``start`` in order, for building
    attention masks. Each group has at most ``window`` rows.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        col("parts").ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * _TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
