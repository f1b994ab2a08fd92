"""Sharding by consistent hashing with bounded loads, using native Spark operators.

Follows Mirrokni, Thorup and Zadimoghaddam (2018). Each shard owns many virtual nodes on a hash
ring. A key is assigned to the first node clockwise whose shard has remaining capacity.
"""

import hashlib
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, shiftright, struct, xxhash64
from pyspark.sql.types import AtomicType

from plumbline.llm.allotment import (
    allocate_by_rank,
    create_integer_df,
    flatten_row_struct,
)

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class ShardAllocation(NamedTuple):
    """Maps ``count`` keys of an arc, starting at rank ``first``, to shard slots starting at ``first_slot``."""

    group: int
    first: int
    count: int
    home_shard: int
    shard: int
    first_slot: int


class HashRing:
    """The virtual nodes of all shards in clockwise order. Arc ``i`` ends at node ``i``, inclusive.

    A node's position depends only on its shard and index, so adding a shard never moves existing nodes.
    """

    def __init__(self, n_shards: int, virtual_nodes: int) -> None:
        nodes = sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        self.points = [point for point, _ in nodes]
        self.owners = [shard for _, shard in nodes]
        self.cell_shift = 64 - len(nodes).bit_length()

    def arc_of(self, hash_value: int) -> int:
        """Return the index of the arc containing a hash."""
        return bisect_left(self.points, hash_value) % len(self.points)

    def cells(self) -> list[tuple[int, int, int, int]]:
        """Return ``(cell, low, high, arc)`` for each arc and each cell (hash-prefix bucket) it overlaps.

        There are at most twice as many cells as arcs, so keys can be matched to arcs with an equi-join.
        """
        lower_bounds = [_LOWEST, *(point + 1 for point in self.points)]
        return [
            (cell, low, high, self.arc_of(high))
            for low, high in zip(lower_bounds, [*self.points, _HIGHEST], strict=True)
            for cell in range(low >> self.cell_shift, (high >> self.cell_shift) + 1)
        ]

    def shares(
        self, keys_per_arc: Mapping[int, int], capacities: Sequence[int]
    ) -> list[ShardAllocation]:
        """Allocate each arc's keys to shards, overflowing clockwise when a shard is full."""
        loads = [0] * len(capacities)
        allocations = []
        for arc, n_keys in sorted(keys_per_arc.items()):
            n_assigned, node = 0, arc
            while n_assigned < n_keys:
                shard = self.owners[node % len(self.owners)]
                if count := min(n_keys - n_assigned, capacities[shard] - loads[shard]):
                    allocations.append(
                        ShardAllocation(
                            arc,
                            n_assigned,
                            count,
                            self.owners[arc],
                            shard,
                            loads[shard],
                        )
                    )
                    n_assigned += count
                    loads[shard] += count
                node += 1
        return allocations


def _hash_virtual_node(shard: int, node: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard. Without slack they sum to exactly ``n_rows``."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    base_capacity, remainder = divmod(n_rows, n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    tie_break: Sequence[str] | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (contiguous from 0) and its key's ``home_shard``.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up; without slack, counts differ
    by at most one. A row overflows only if its home shard is full, so adding a shard reassigns few
    rows beyond those the new shard receives. More slack means fewer reassignments.

    Every row is assigned. Rows with duplicate or null keys share a home shard and overflow as usual;
    the ``tie_break`` columns (all atomic-typed columns by default) order them and distribute them across
    tasks. Identical texts with different keys are assigned independently. Input columns are preserved
    unless named like one of the three new columns. ``df`` is read more than once and must be deterministic.

    Collects one count per arc to the driver. Broadcast table sizes depend only on the number of arcs
    and shuffle partitions. The rows are shuffled once.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack must not be negative"
        )
    if tie_break is None:
        tie_break = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
    spark = df.sparkSession
    ring = HashRing(n_shards, virtual_nodes)
    row = col("row")
    key_hash = xxhash64(row[key])
    tie_break_hash = xxhash64(key_hash, *[row[name] for name in tie_break])
    cells_df = create_integer_df(spark, ring.cells(), ["cell", "low", "high", "group"])
    in_arc = (
        shiftright(key_hash, ring.cell_shift) == cells_df.cell
    ) & key_hash.between(cells_df.low, cells_df.high)
    with_arc_df = (
        df.select(struct("*").alias("row"))
        .join(broadcast(cells_df), in_arc)
        .select("row", "group", tie_break_hash.alias("ticket"))
    )
    keys_per_arc = dict(with_arc_df.groupBy("group").count().collect())
    allocations = ring.shares(
        keys_per_arc, shard_capacities(sum(keys_per_arc.values()), n_shards, slack)
    )
    return flatten_row_struct(
        allocate_by_rank(with_arc_df, allocations, ShardAllocation._fields),
        shard=col("shard").cast("int"),
        slot=col("first_slot") + col("turn"),
        home_shard=col("home_shard").cast("int"),
    )


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=<s>/part=<p>`` in slot order.

    Part ``p`` starts at slot ``p * rows_per_file``, so multiple tasks can write a large shard in parallel.
    """
    if "part" in map(str.lower, assigned_df.columns):
        raise ValueError("rename column 'part': the folder layout uses that name")
    with_part_df = assigned_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = with_part_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
