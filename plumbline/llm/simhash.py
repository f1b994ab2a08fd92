"""SimHash near-duplicate detection, using meet-in-the-middle ball hashing to find edges.

Two fingerprints are within distance ``r`` if and only if their Hamming balls of radius ``floor(r / 2)``
and ``ceil(r / 2)`` intersect. Each distinct fingerprint therefore emits the variants in its ball, and
shuffling by variant co-locates neighbours.

At distance 3 the larger ball has 2,081 points, so variants are shuffled in bundles. A bundle holds all
variants that differ only within one 16-bit block, keyed by the variant with that block masked.
Neighbours differ in some block, hence by at most ``r - 1`` bits outside it, so the 196 bundles of
the smaller ball guarantee a collision. Only colliding bundles are exploded into variants.
Keys retain 48 bits, so random collisions stay rare among tens of billions of fingerprints.
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from plumbline.llm.allotment import nested_literal, get_shuffle_partitions
from plumbline.llm.workers import map_column, sanitize_text
from plumbline.operators.graph import connected_components
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import first_per_key
from plumbline.storage import ScratchSpace

_SEED = 42
_BITS = 64
_BLOCK_BITS = 16
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
_SHINGLE_BATCH_SIZE = 1 << 15

# A Hamming ball grows about twentyfold with each additional bit of radius.
MAX_DISTANCE = 5


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list[list[int]]:
    return [
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    ]


def simhash_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, its :func:`fingerprint` and ``component_id``.

    Fingerprints share an edge if at most ``max_distance`` bits differ. ``component_id`` is the minimum
    id in the connected component, including the document's own. No edge is missed. Null and blank
    texts have fingerprint 0 and are matched as usual. A row with a null id still connects its
    neighbours; ``component_id`` is null only if every id in the component is null.

    Texts are read once and never shuffled. Exact duplicates share a fingerprint, which is searched
    only once regardless of the number of duplicates.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {MAX_DISTANCE}"
        )
    scratch = ScratchSpace(docs_df.sparkSession, "simhash")
    transform = partial(_fingerprint_batch, shingle_words=shingle_words)
    fingerprints_df = scratch.materialize(
        map_column(
            docs_df,
            col(id_col).alias("doc_id"),
            sanitize_text(text_col),
            transform,
            "fingerprint long",
        )
    )
    edges_df = build_hamming_edges(fingerprints_df, max_distance)
    components_df = connected_components(edges_df).toDF("fingerprint", "root")
    with_root_df = lookup(
        fingerprints_df, components_df, ["fingerprint"], spread_by=["doc_id"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    group_stats_df = with_root_df.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("members")
    )
    duplicate_groups_df = scratch.materialize(
        group_stats_df.filter(col("members") > 1).drop("members")
    )
    return lookup(
        with_root_df, duplicate_groups_df, ["root"], spread_by=["doc_id"]
    ).select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def build_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, hub)`` edges with the same connected components as all pairs within ``max_distance``.

    Fingerprints that share a variant are connected only to its hub: the minimum fingerprint within the
    smaller radius of that variant, which is a neighbour of them all. A hot variant therefore produces a
    star graph rather than all pairs.
    """
    simhash = col("fingerprint")
    block = col("block")
    bundle = col("bundle")
    flip = col("flip")
    block_mask = _BLOCK_MASK if max_distance % 2 else 0
    shifts = range(0, _BITS, _BLOCK_BITS) if block_mask else [0]
    bundle_specs = [
        {"block": shift, "flip": mask}
        for shift in shifts
        for mask in _hamming_ball_masks(
            (bit for bit in range(_BITS) if not block_mask << shift >> bit & 1),
            max_distance // 2,
        )
    ]
    radius = (max_distance + 1) // 2
    inner_masks = [
        _hamming_ball_masks(range(block_mask.bit_length()), radius - n_flips)
        for n_flips in range(radius + 1)
    ]

    def mask_block(shift: Column) -> Column:
        return simhash.bitwiseOR(
            call_function("shiftleft", lit(block_mask).cast("long"), shift)
        )

    # Shuffle only the fingerprint and bundle index, computing the bundle key on both sides of the
    # shuffle. Partition counts are explicit because AQE cannot anticipate the row fan-out.
    bundle_spec = nested_literal(bundle_specs, "array<struct<block: int, flip: long>>")[
        col("number")
    ]
    key_cols = {
        "bundle": mask_block(bundle_spec.block).bitwiseXOR(bundle_spec.flip),
        "block": bundle_spec.block,
    }
    bundles_df = (
        fingerprints_df.select(simhash)
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints_df), xxhash64(simhash))
        .select(
            simhash,
            explode(sequence(lit(0), lit(len(bundle_specs) - 1))).alias("number"),
        )
        .repartition(get_shuffle_partitions(fingerprints_df), *key_cols.values())
        .withColumns(key_cols)
    )
    rows_per_key = count("*").over(Window.partitionBy(bundle, block))
    collisions_df = bundles_df.withColumn("company", rows_per_key).filter(
        col("company") > 1
    )

    outer_distance = bit_count(mask_block(block).bitwiseXOR(bundle))
    block_value = call_function("shiftrightunsigned", simhash, block).bitwiseAND(
        block_mask
    )
    variants_df = collisions_df.withColumn(
        "flip",
        explode(nested_literal(inner_masks, "array<array<long>>")[outer_distance]),
    ).select(
        simhash,
        block,
        bundle,
        block_value.bitwiseXOR(flip).alias("inside"),
        (outer_distance + bit_count(flip)).alias("depth"),
    )
    hub_window = Window.partitionBy(bundle, block, "inside").orderBy(
        col("depth") > max_distance // 2, simhash
    )
    hub = first(simhash).over(
        hub_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs_df = variants_df.select(simhash, hub.alias("hub"))
    return pairs_df.filter(
        bit_count(simhash.bitwiseXOR(col("hub"))).between(1, max_distance)
    )


def _hamming_ball_masks(bits: Iterable[int], radius: int) -> list[int]:
    """Return all signed 64-bit masks that flip at most ``radius`` of the given ``bits``."""
    bit_masks = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits]
    return [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(bit_masks, size)
    ]


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per :func:`simhash_groups` group, with the columns of ``docs_df``.

    Keeps the row with the smallest id, ordering nulls last. Ids need not be unique: rows are identified
    by id and text, and ties on both are broken arbitrarily.
    """
    doc_id = col(id_col)
    row_key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
    keyed_df = docs_df.select(
        row_key.alias("doc_id"), col(text_col).alias("text"), struct("*").alias("row")
    )
    groups_df = simhash_groups(
        keyed_df, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicate_keys_df = ScratchSpace(docs_df.sparkSession, "simhash").materialize(
        groups_df.groupBy("doc_id", is_canonical.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    rows_df = keyed_df.drop("text")
    deduped_df = lookup(
        rows_df,
        duplicate_keys_df.select("doc_id"),
        ["doc_id"],
        "left_anti",
        spread_by=["doc_id"],
    )
    tied_keys_df = duplicate_keys_df.filter("stays").select("doc_id")
    if not tied_keys_df.isEmpty():
        tied_rows_df = lookup(
            rows_df, tied_keys_df, ["doc_id"], "left_semi", spread_by=["doc_id"]
        )
        deduped_df = deduped_df.unionByName(
            first_per_key(tied_rows_df, ["doc_id"], ["doc_id"])
        )
    return deduped_df.select("row.*")
