"""Triplet mining for embedding models: an anchor, a same-label positive, and hard negatives from other labels.

Scores are exact integer inner products of quantized vectors (:mod:`plumbline.llm.packed_products`). Anchors
and candidate rows are both hash-partitioned into blocks, and a task scores one tile (a block of each) at a time,
so neither side is broadcast and large labels do not cause skew. A tile emits only its top-k rows for each anchor.

The score band for negatives depends on the positive's score, so there are two passes: within labels, then across them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plumbline.functions.logic import is_true
from plumbline.llm.allotment import get_shuffle_partitions
from plumbline.llm.packed_products import MAX_NORM, PackedCandidates, norm_upper_bound
from plumbline.llm.words import list_parts
from plumbline.llm.workers import distribute_package
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import first_per_key, top_n_per_group
from plumbline.storage import ScratchSpace

_MASKED_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 17

# Blocks may be shrunk so that every task gets one, but not below this size.
_MIN_BLOCK_ROWS = 512

# Block size limits. Each vector is shuffled once per block on the other side, so blocks are as large as is safe.
_BLOCK_COMPONENTS = 1 << 22
_MOST_BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class _HardNegativeMiner:
    """Finds positives and hard negatives within one tile of ``anchors`` and candidate ``rows``."""

    positives: int
    negatives: int
    band_percent: tuple[int, int]

    def find_positives(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """Return each anchor's top-scoring rows in a single-label tile, excluding the anchor itself."""
        rows = rows.sort_by("id")
        anchor_ids, row_ids = _factorize_columns(anchors["id"], rows["id"])
        matches = []
        for batch_idx, scores in _iter_score_batches(anchors, rows):
            scores[anchor_ids[batch_idx, None] == row_ids] = _MASKED_SCORE
            matches += _pop_top_k(scores, batch_idx, self.positives)
        anchor_idx, row_idx, score = np.hstack(matches)
        return pa.table(
            [anchors["id"].take(anchor_idx), rows["id"].take(row_idx), score],
            ["id", "positive_id", "score"],
        )

    def find_negatives(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """For each anchor-positive pair, return the top-scoring rows with other labels within its score band."""
        rows = rows.sort_by("id")
        anchor_labels, row_labels = _factorize_columns(anchors["label"], rows["label"])
        positive_scores, offsets = list_parts(
            anchors["positive_scores"].combine_chunks()
        )
        pair_to_anchor = np.repeat(np.arange(anchors.num_rows), np.diff(offsets))
        min_scores = -_percent_of(-positive_scores, self.band_percent[0])
        max_scores = _percent_of(positive_scores, self.band_percent[1])
        matches = []
        for batch_idx, scores in _iter_score_batches(anchors, rows):
            scores[anchor_labels[batch_idx, None] == row_labels] = _MASKED_SCORE
            pairs = np.concatenate(
                [np.arange(offsets[i], offsets[i + 1]) for i in batch_idx]
            )
            pair_scores = scores[batch_idx.searchsorted(pair_to_anchor[pairs])]
            pair_scores[pair_scores > max_scores[pairs, None]] = _MASKED_SCORE
            matches += _pop_top_k(pair_scores, pairs, self.negatives)
        triplets = np.hstack(matches)
        pair_idx, row_idx, score = triplets[:, triplets[2] >= min_scores[triplets[0]]]
        return pa.table(
            {
                "anchor_id": anchors["id"].take(pair_to_anchor[pair_idx]),
                "positive_id": anchors["positive_ids"]
                .combine_chunks()
                .flatten()
                .take(pair_idx),
                "negative_id": rows["id"].take(row_idx),
                "positive_score": positive_scores[pair_idx],
                "negative_score": score,
            }
        )


def _factorize_columns(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> list[np.ndarray]:
    """Dictionary-encode two columns of any scalar type together, so that equal values get the same integer code."""
    codes = (
        pa.concat_arrays([*left.chunks, *right.chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.split(codes, [len(left)])


def _group_by_dimension(
    vectors: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row positions and vector matrix for each vector length, so that no padding is needed."""
    array = vectors.combine_chunks()
    lengths = array.value_lengths().to_numpy()
    for length in np.unique(lengths):
        positions = np.flatnonzero(lengths == length)
        yield positions, array.take(positions).flatten().to_numpy().reshape(
            len(positions), length
        )


def _iter_score_batches(
    anchors: pa.Table, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of anchor positions, ascending within each batch, with their scores against all rows."""
    groups = list(_group_by_dimension(rows["vector"]))
    batch_size = max(_SCORES_PER_BATCH // rows.num_rows, 1)
    for positions, left in _group_by_dimension(anchors["vector"]):
        packed = [
            PackedCandidates(right[:, : left.shape[1]], norm_upper_bound(left))
            for _, right in groups
        ]
        for start in range(0, len(left), batch_size):
            batch = left[start : start + batch_size]
            scores = np.empty((len(batch), rows.num_rows), np.int64)
            for (columns, right), candidates in zip(groups, packed, strict=True):
                scores[:, columns] = candidates.scores(batch[:, : right.shape[1]])
            yield positions[start : start + batch_size], scores


def _pop_top_k(
    scores: np.ndarray, row_keys: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each row's top ``k`` scores as (row key, position, score) columns, masking them in ``scores`` in place.

    Ties are broken by the lowest position.
    """
    row_idx = np.arange(len(scores))
    for _ in range(k):
        positions = scores.argmax(axis=1)
        matches = np.stack([row_keys, positions, scores[row_idx, positions]])
        scores[row_idx, positions] = _MASKED_SCORE
        yield matches[:, matches[2] != _MASKED_SCORE]


def _percent_of(values: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``values * percent // 100`` without overflowing the intermediate product."""
    quotient, remainder = np.divmod(values, 100)
    return quotient * percent + remainder * percent // 100


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets from labeled vectors.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending id. Rows matching ``is_anchor`` are scored against all
    rows. An anchor's positives are the top ``positives`` other rows with the same label. Each positive gets the
    top ``negatives`` rows with other labels whose score is within ``band_percent`` of its own, inclusive:
    similar enough to be hard, but not so similar that they are probably mislabeled. An anchor without
    positives, or a positive with no negatives in its band, produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    treated as zero-padded. Rows are deduplicated by id, keeping the smallest label and then the smallest
    vector. The job fails if a vector's norm is too large for exact 64-bit scores.

    The cost is O(anchors * rows), split into tiles of at most about ``block_rows`` per side. This defaults to
    :func:`max_rows_per_block` of the mean vector dimension, so that task memory does not grow with dimensionality.
    """
    counts = (
        count for count in (positives, negatives, block_rows) if count is not None
    )
    if min(counts) < 1 or not 0 <= band_percent[0] <= band_percent[1] <= 100:
        raise ValueError(
            "counts must be positive, and band_percent must be two ascending numbers from 0 to 100"
        )
    distribute_package(vectors.sparkSession)
    miner = _HardNegativeMiner(positives, negatives, band_percent)
    scratch = ScratchSpace(vectors.sparkSession, "hard-negatives")
    selected = vectors.select(
        id_col, label_col, col(vector_col).cast("array<double>"), is_true(is_anchor)
    )
    rows = scratch.materialize(
        _quantize_vectors(selected.toDF("id", "label", "vector", "is_anchor"), scale)
    )
    n_rows, dimensions = rows.agg(F.count("*"), avg(size("vector"))).first()
    block_rows = block_rows or max_rows_per_block(dimensions or 0)
    rows_per_task = min(
        max(math.ceil(n_rows / get_shuffle_partitions(rows)), _MIN_BLOCK_ROWS),
        block_rows,
    )
    anchors = scratch.materialize(
        _find_anchor_positives(rows, miner, block_rows, rows_per_task, scratch)
    )

    anchor_blocks = math.ceil(anchors.count() / block_rows)
    min_row_blocks = min(
        get_shuffle_partitions(rows) / max(anchor_blocks, 1), n_rows / _MIN_BLOCK_ROWS
    )
    row_blocks = math.ceil(max(n_rows / block_rows, min_row_blocks))
    grid = {"anchor_blocks": lit(anchor_blocks), "row_blocks": lit(row_blocks)}
    schema = _schema(
        rows,
        ["anchor_id", "positive_id", "negative_id"],
        ["positive_score", "negative_score"],
    )
    matches = _apply_per_tile(
        anchors.withColumns(grid),
        rows.withColumns(grid),
        [],
        miner.find_negatives,
        schema,
    )
    pair_cols = ["anchor_id", "positive_id"]
    order_by = [desc("negative_score"), "negative_id"]
    ranked = top_n_per_group(matches, pair_cols, order_by, negatives, "rank")
    return ranked.select(
        *pair_cols, "rank", "negative_id", "positive_score", "negative_score"
    )


def max_rows_per_block(dimensions: float) -> int:
    """Return the maximum number of vectors of the given dimension per block."""
    return min(math.ceil(_BLOCK_COMPONENTS / max(dimensions, 1)), _MOST_BLOCK_ROWS)


def _quantize_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows, quantize the vectors to integers and deduplicate by id."""

    def quantize(component: Column) -> Column:
        overflow_error = raise_error(
            "a component is too large for exact 64-bit scores; use a smaller scale"
        )
        return when(
            F.abs(component * scale) < MAX_NORM, floor(component * scale)
        ).otherwise(overflow_error)

    is_finite = forall("vector", lambda component: is_true(F.abs(component) < math.inf))
    valid_rows = rows.filter(
        col("id").isNotNull() & col("label").isNotNull() & is_finite
    )
    quantized = valid_rows.withColumn(
        "vector", transform("vector", quantize).cast("array<int>")
    )
    return first_per_key(quantized, ["id"], ["label", "vector", desc("is_anchor")])


def _find_anchor_positives(
    rows: DataFrame,
    miner: _HardNegativeMiner,
    block_anchors: int,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return anchors that have positives, with ``positive_ids`` and ``positive_scores``. Tiles are built per label."""
    block_counts = rows.groupBy("label").agg(
        ceil(count_if("is_anchor") / block_anchors).alias("anchor_blocks"),
        ceil(F.count("*") / block_rows).alias("row_blocks"),
    )
    labels_with_anchors = scratch.materialize(
        block_counts.filter(col("anchor_blocks") > 0)
    )
    candidates = lookup(rows, labels_with_anchors, ["label"], "inner", spread_by=["id"])
    schema = _schema(rows, ["id", "positive_id"], ["score"])
    matches = _apply_per_tile(
        candidates.filter("is_anchor"),
        candidates,
        ["label"],
        miner.find_positives,
        schema,
    )
    ranked = top_n_per_group(
        matches, ["id"], [desc("score"), "positive_id"], miner.positives, "rank"
    )
    positives_by_anchor = ranked.groupBy("id").agg(
        collect_list(struct("positive_id", "score")).alias("best")
    )
    columns = [
        col("best.positive_id").alias("positive_ids"),
        col("best.score").alias("positive_scores"),
    ]
    return (
        rows.filter("is_anchor")
        .join(positives_by_anchor, "id")
        .select("id", "label", "vector", *columns)
    )


def _schema(
    rows: DataFrame, id_cols: Sequence[str], score_cols: Sequence[str]
) -> StructType:
    columns = [
        *(col("id").alias(name) for name in id_cols),
        *(lit(None).cast("long").alias(name) for name in score_cols),
    ]
    return rows.select(*columns).schema


def _apply_per_tile(
    anchors: DataFrame,
    rows: DataFrame,
    join_keys: Sequence[str],
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``tile_fn`` to every pair of an anchor block and a row block that match on ``join_keys``.

    Both sides must have ``anchor_blocks`` and ``row_blocks`` count columns. Tiles are small but CPU-heavy,
    so an explicit repartition prevents AQE from coalescing the partitions.
    """
    tile_keys = [*join_keys, "anchor_block", "row_block"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Replicate each row to its tiles. Columns are re-aliased to avoid ambiguous self-join references."""
        return (
            df.toDF(*df.columns)
            .filter(col("anchor_blocks") > 0)
            .withColumn(f"{side}_block", pmod(xxhash64("id"), col(f"{side}_blocks")))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0).cast("long"), col(f"{other_side}_blocks") - 1)),
            )
            .drop("anchor_blocks", "row_blocks", "is_anchor")
            .repartition(get_shuffle_partitions(df), *tile_keys)
        )

    def apply_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            tile_fn(left, right) if left.num_rows and right.num_rows else pa.table({})
        )

    tiles = (
        assign_tiles(anchors, "anchor", "row")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(rows, "row", "anchor").groupBy(*tile_keys))
    )
    return tiles.applyInArrow(apply_if_nonempty, schema)
