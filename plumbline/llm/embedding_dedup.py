"""Near-duplicate detection by cosine similarity, using binary codes to select pairs for exact verification.

1. Each vector is quantized once, and exact duplicates are collapsed into one row with a count.
2. Random-hyperplane LSH assigns the codes to buckets, using enough hash tables for a similar pair to
   collide in one (:mod:`plumbline.llm.hyperplanes`). Oversized buckets are split into tiles (pairs of
   blocks), so no task holds more than two blocks of a bucket.
3. Within a tile, confidence bounds from the codes prune most pairs, and therefore most vectors.
4. Only the remaining vectors are shuffled at full precision, and only the remaining pairs are verified.

Pairs are never shuffled. For each vector, a tile returns a link count and one edge of a spanning forest.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from plumbline.llm.allotment import get_shuffle_partitions
from plumbline.llm.binary_codes import Codes, quantizer
from plumbline.llm.hyperplanes import NO_BUCKET, Hyperplanes, choose_lsh_params
from plumbline.llm.words import as_lists, as_strings, lengths_to_offsets, string_parts
from plumbline.llm.workers import map_column
from plumbline.operators.graph import connected_components
from plumbline.operators.joins import lookup
from plumbline.storage import ScratchSpace

_QUANTIZED_SCHEMA = "digest binary, dimensions int, exact binary, signs binary, factors array<float>, buckets array<long>"

# A distinct vector is keyed by its minimum id. The variant distinguishes different vectors with the same id.
_VECTOR_KEY = ["vec_id", "variant"]
_BUCKET_KEY = ["dimensions", "table", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]

_MAX_GATHERED_VALUES = 1 << 21


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. Exact vectors are serialized in their source ``precision``."""

    threshold: float
    sigmas: float
    planes: Hyperplanes
    seed: int
    precision: type[np.floating]

    def encode(self, vectors: pa.ListArray) -> list[pa.Array]:
        """Quantize and hash each vector. Invalid vectors get null in every output column."""
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        positions = np.full(len(vectors), -1)
        batches = [self._encode_rows(np.ones((1, 1)))]
        offset = 1
        for dimensions in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == dimensions)
            values = (
                vectors.take(rows)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, dimensions)
            )
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            if is_valid.any():
                batches.append(self._encode_rows(values[is_valid]))
                positions[rows[is_valid]] = offset + np.arange(is_valid.sum())
                offset += is_valid.sum()
        order = pa.array(positions, mask=positions < 0)
        return [
            pa.concat_arrays(column).take(order)
            for column in zip(*batches, strict=True)
        ]

    def _encode_rows(self, values: np.ndarray) -> list[pa.Array]:
        count, dimensions = values.shape
        unit_vectors = _l2_normalize(values)
        codes = quantizer(dimensions, self.seed).encode(unit_vectors)
        buckets, n_tables = self.planes.buckets(unit_vectors)
        return [
            pa.array(
                [xxh3_128_digest(row) for row in _scale_by_max_abs(values)], pa.binary()
            ),
            pa.array(np.full(count, dimensions, np.int32)),
            _to_binary_array(values.astype(self.precision)),
            _to_binary_array(codes.signs),
            _to_list_array(codes.factors),
            as_lists(buckets, lengths_to_offsets(n_tables)),
        ]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to at least one candidate pair, based on their binary codes."""
        left, right, is_candidate = self._possible_pairs(tile)
        candidates = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.select([*_VECTOR_KEY, *_TILE_KEY, "block"]).take(candidates)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked row's neighbor count, including duplicates, and its component root (``hub``) in a tile.

        To avoid double counting, a pair counts only in the first hash table where it shares a bucket.
        """
        left, right, is_candidate = self._possible_pairs(tile)
        for keys in _to_matrix(
            pc.list_slice(tile["buckets"], 0, tile["table"][0].as_py() + 1)
        ).T[:-1]:
            is_candidate &= (keys[left, None] != keys[right]) | (
                keys[right] == NO_BUCKET
            )
        rows, columns = np.nonzero(is_candidate)
        src, dst = left[rows], right[columns]
        unit_vectors = _l2_normalize(
            _to_matrix(tile["exact"]).view(self.precision).astype(np.float64)
        )
        is_similar = (
            _compute_cosine_similarities(unit_vectors, src, dst) >= self.threshold
        )
        src, dst = src[is_similar], dst[is_similar]
        copies = tile["copies"].to_numpy()
        size = tile.num_rows
        links = (
            np.bincount(src, copies[dst], size) + np.bincount(dst, copies[src], size)
        ).astype(np.int64)
        root_ids = tile["vec_id"].take(_find_component_roots(size, src, dst))
        return (
            tile.select(_VECTOR_KEY)
            .append_column("links", [links])
            .append_column("hub", root_ids)
            .filter(links > 0)
        )

    def _possible_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of a tile's two blocks and a mask of unique pairs that may reach the threshold."""
        dimensions, low, high = (
            tile[name][0].as_py() for name in ("dimensions", "low_block", "high_block")
        )
        blocks = tile["block"].to_numpy()
        factors = _to_matrix(tile["factors"])
        codes = Codes(_to_matrix(tile["signs"]).reshape(*factors.shape, -1), factors)

        # Sort by key so that the code used for each vector of a pair does not depend on input row order.
        order = (
            pc.sort_indices(tile, [(name, "ascending") for name in _VECTOR_KEY])
            .to_numpy()
            .astype(np.int64)
        )
        left = order[blocks[order] == low]
        right = order[blocks[order] == high]
        encoder = quantizer(dimensions, self.seed)
        is_candidate = encoder.may_reach(
            codes.take(left), codes.take(right), self.threshold, self.sigmas
        )
        return left, right, np.triu(is_candidate, 1) if low == high else is_candidate


def _scale_by_max_abs(values: np.ndarray) -> np.ndarray:
    """Scale each row to a maximum absolute value of 1, so that its squares neither overflow nor all underflow."""
    return values / np.abs(values).max(axis=1, keepdims=True)


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    scaled = _scale_by_max_abs(values)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return as_strings(
        matrix.ravel().view(np.uint8),
        np.arange(len(matrix) + 1) * matrix[0].nbytes,
        pa.binary(),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists or binary values to a matrix with one row per value."""
    array = column.combine_chunks()
    values = (
        array.flatten().to_numpy()
        if pa.types.is_list(array.type)
        else string_parts(array)[0]
    )
    return values.reshape(len(array), -1)


def _compute_cosine_similarities(
    unit_vectors: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(src))
    batch_size = max(_MAX_GATHERED_VALUES // unit_vectors.shape[1], 1)
    for start in range(0, len(src), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = np.einsum(
            "ij,ij->i", unit_vectors[src[batch]], unit_vectors[dst[batch]]
        )
    return similarities


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using root hooking and pointer jumping."""
    roots = np.arange(size)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def cluster_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    sigmas: float = 5.0,
    block_rows: int = 1024,
    sample_rows: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows. ``component_id`` is the smallest id in the connected
    component, and that row is kept. A pair exactly at the threshold is missed with probability ``miss_rate``
    at any table size, plus the probability of an error beyond ``sigmas`` standard errors. More similar pairs
    are missed far less often, and exact duplicates never are.

    Vectors that are null, empty or zero, or have a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. A row with a null id has no links and is not kept. A repeated row counts as a
    duplicate. Different vectors with the same id each have their own links, and share a component.

    The vectors' common direction is estimated from up to ``sample_rows`` rows and excluded from hashing.
    The same sample is used to detect clusters, which are then split with longer hash keys.

    Exact duplicates add no comparisons. ``m`` distinct, mutually similar vectors need ``m * m`` comparisons, because
    their links must be counted, but the work is distributed over tiles of ``block_rows`` by ``block_rows``.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or block_rows < 1:
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and block_rows must be positive"
        )
    scratch = ScratchSpace(vectors.sparkSession, "embeddings")
    vec_id = col("vec_id")
    is_float32 = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    vector = when(col(id_col).isNotNull(), col(vector_col).cast("array<double>"))
    n_vectors = vectors.count()
    planes = Hyperplanes(
        choose_lsh_params(n_vectors, threshold, miss_rate, block_rows).bits,
        threshold,
        miss_rate,
        seed,
    )
    sample = vectors.filter(
        pmod(xxhash64(id_col, vector_col), lit(n_vectors // sample_rows + 1)) == 0
    )
    planes = planes.fitted(
        _group_unit_vectors_by_dim(sample.select(vector), sample_rows),
        n_vectors / block_rows,
    )
    search = _SimilaritySearch(
        threshold, sigmas, planes, seed, np.float32 if is_float32 else np.float64
    )
    quantized = scratch.materialize(
        map_column(
            vectors,
            col(id_col).alias("vec_id"),
            vector,
            search.encode,
            _QUANTIZED_SCHEMA,
        )
    )
    payload_aggs = [
        first(name).alias(name)
        for name in quantized.columns
        if name not in ("vec_id", "digest")
    ]
    distinct = scratch.materialize(
        quantized.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(vec_id).alias("vec_id"),
            F.hash("digest").alias("variant"),
            F.count("*").alias("copies"),
            *payload_aggs,
        )
    )
    linked = scratch.materialize(
        _find_similarity_links(distinct, search, block_rows, scratch)
    )

    components = connected_components(linked.select(vec_id, "hub")).toDF(
        "vec_id", "component_id"
    )
    duplicate_groups = (
        distinct.join(
            linked.groupBy(*_VECTOR_KEY).agg(F.sum("links").alias("links")),
            _VECTOR_KEY,
            "left",
        )
        .join(components, "vec_id", "left")
        .filter(
            (col("copies") > 1)
            | col("links").isNotNull()
            | col("component_id").isNotNull()
        )
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", vec_id).alias("component_id"),
        )
    )
    duplicate_lookup = scratch.materialize(duplicate_groups)
    component_id = coalesce("component_id", vec_id)
    return lookup(
        quantized.select(vec_id, "digest"),
        duplicate_lookup,
        ["digest"],
        spread_by=["vec_id"],
    ).select(
        vec_id,
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(vec_id == component_id, lit(False)).alias("kept"),
    )


def _group_unit_vectors_by_dim(sample: DataFrame, max_rows: int) -> list[np.ndarray]:
    """Collect up to ``max_rows`` distinct vectors and return the valid ones as one normalized matrix per dimension."""
    vectors_by_dim = defaultdict(list)
    for (vector,) in (
        sample.toDF("vector").distinct().orderBy(xxhash64("vector")).take(max_rows)
    ):
        values = np.array(vector or [], float)
        if np.isfinite(values).all() and values.any():
            vectors_by_dim[len(values)].append(values)
    return [
        np.unique(_l2_normalize(np.array(rows)), axis=0)
        for rows in vectors_by_dim.values()
    ]


def _find_similarity_links(
    distinct: DataFrame,
    search: _SimilaritySearch,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each vector's ``links`` count and component root (``hub``), once per tile in which it has links."""
    keys = posexplode("buckets").alias("table", "bucket")
    bucketed = distinct.select(
        *_VECTOR_KEY, "dimensions", "signs", "factors", keys
    ).filter(col("bucket") != NO_BUCKET)
    blocks = ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    oversized_buckets = scratch.materialize(
        bucketed.groupBy(*_BUCKET_KEY).agg(blocks).filter(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    tiles = (
        lookup(bucketed, oversized_buckets, _BUCKET_KEY, spread_by=_VECTOR_KEY)
        .withColumn("block", pmod(F.hash(*_VECTOR_KEY), n_blocks))
        .withColumn("facing", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "facing"),
                "high_block": greatest("block", "facing"),
            }
        )
        .select(*_VECTOR_KEY, *_TILE_KEY, "block", "signs", "factors")
    )
    candidates = _apply_per_tile(
        tiles, search.screen, tiles.select(*_VECTOR_KEY, *_TILE_KEY, "block").schema
    )
    candidate_vectors = candidates.join(
        distinct.drop("digest", "dimensions"), _VECTOR_KEY
    )
    output_template = distinct.select(
        *_VECTOR_KEY, col("copies").alias("links"), col("vec_id").alias("hub")
    )
    return _apply_per_tile(candidate_vectors, search.link, output_template.schema)


def _apply_per_tile(
    df: DataFrame, tile_fn: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``tile_fn`` to each tile. Tiles are small but CPU-heavy, so repartition to prevent AQE coalescing."""
    grouped = df.repartition(get_shuffle_partitions(df), *_TILE_KEY).groupBy(*_TILE_KEY)
    return grouped.applyInArrow(lambda tile: tile_fn(tile), schema)
