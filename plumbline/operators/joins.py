"""Lookup joins that avoid both unbounded broadcasts and skew from hot keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from plumbline.functions.logic import any_of
from plumbline.operators.bloom import BloomFilter
from plumbline.storage import ScratchSpace

LookupKind = Literal["left", "inner", "left_semi", "left_anti"]

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = ("spark.plumbline.broadcastBytes", 10 * 1024 * 1024)
HOT_KEY_ROWS_CONF = ("spark.plumbline.hotKeyRows", 10_000)

_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000

# Key frequencies are estimated from about this many sampled rows per salt bucket.
_SAMPLES_PER_SALT_BUCKET = 100


def _get_int_conf(df: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(df.sparkSession.conf.get(name, str(default)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's source files is within the broadcast threshold.

    Uses their measured size, not an estimate of the size after filters and aggregations. A source
    of unknown size never fits.
    """
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes) <= _get_int_conf(
        table, BROADCAST_BYTES_CONF
    )


def materialize_for_lookups(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Materialize ``df`` if a :func:`lookup` against any of ``tables`` would otherwise compute it twice.

    All columns are written, so select the ones you need first.
    """
    if all(map(fits_broadcast, tables)):
        return df
    return ScratchSpace(df.sparkSession, "lookups").materialize(df)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: LookupKind = "left",
    spread_by: Sequence[str] | None = None,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup ``table`` with one or a few rows per key.

    A table that :func:`fits_broadcast` is broadcast and ``df`` is not shuffled. Otherwise a batch
    ``df`` goes through :func:`salted_join`. The result is always the same as a plain join.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(on), how)
    if df.isStreaming:
        return df.join(table, list(on), how)
    return salted_join(df, table, on, how, spread_by, keys_in)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: LookupKind = "left",
    spread_by: Sequence[str] | None = None,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join ``df`` to ``table``, splitting the hot keys of ``df`` across salt buckets.

    Only ``table`` rows with a hot key are replicated, once per bucket. The hot key list is capped,
    so it is safe to broadcast; a key beyond the cap holds at most ``1 / _MAX_HOT_KEYS`` of the rows
    and is joined unsalted. Rows with a null key match nothing and are salted as well. The salt is a
    deterministic hash of ``spread_by`` (by default all atomic columns), so a retried task sends
    each row to the same partition.

    Detecting hot keys takes a second pass over ``df``, or over ``keys_in``, a cheaper DataFrame with the
    same keys. When chaining lookups, pass the initial input as returned by :func:`materialize_for_lookups`.

    Exact duplicates always get the same salt. However, both sides are shuffled right before the join,
    which lets Spark's AQE skew join handling split any partitions that are still too large.
    """
    on = list(on)
    if spread_by is None:
        spread_by = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
    row_hash = xxhash64(*spread_by)
    hot_keys = broadcast(
        _find_hot_keys(df if keys_in is None else keys_in, on, row_hash)
    )
    n_buckets = least(coalesce("_parts", lit(1)), lit(_MAX_SALT_BUCKETS))
    has_null_key = any_of(col(key).isNull() for key in on)
    salt = pmod(row_hash, when(has_null_key, _MAX_SALT_BUCKETS).otherwise(n_buckets))
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    salted = df.join(hot_keys, on, "left").withColumn("_part", salt).drop("_parts")
    replicated = (
        table.join(hot_keys, on, "left").withColumn("_part", all_salts).drop("_parts")
    )
    return salted.join(replicated, [*on, "_part"], how).drop("_part")


def _find_hot_keys(df: DataFrame, on: Sequence[str], row_hash: Column) -> DataFrame:
    """Return the most frequent keys that need multiple salt buckets, with the bucket count in ``_parts``.

    The list affects only how the join is balanced, never its result, so an estimate is enough.
    Spark pushes the sampling filter down to the scans, which makes the count cheap.
    """
    rows_per_bucket = _get_int_conf(df, HOT_KEY_ROWS_CONF)
    sample_weight = max(rows_per_bucket // _SAMPLES_PER_SALT_BUCKET, 1)
    return (
        df.filter(pmod(row_hash, sample_weight) == 0)
        .groupBy(*on)
        .agg(ceil(count("*") * sample_weight / rows_per_bucket).alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"), *on)
        .limit(_MAX_HOT_KEYS)
    )


class KeySet:
    """A set of distinct keys, of any size, used to filter tables before a shuffle.

    The keys are broadcast if :func:`fits_broadcast` allows. Larger sets are materialized and indexed by a
    :class:`~plumbline.operators.bloom.BloomFilter`, which is built once for all tables. Null keys match nothing.
    """

    def __init__(self, keys: DataFrame, bits_per_key: int = 16) -> None:
        self._on = keys.columns
        self._keys = (
            keys
            if fits_broadcast(keys)
            else ScratchSpace(keys.sparkSession, "keys").materialize(keys)
        )
        self._filter = (
            None
            if fits_broadcast(self._keys)
            else BloomFilter(self._keys, bits_per_key)
        )

    def flag(self, table: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, which is true for all rows with a matching key and possibly a few false positives."""
        if self._filter:
            return self._filter.flag(table, output_col)
        flagged_keys = broadcast(self._keys.withColumn(output_col, lit(True)))
        return table.join(flagged_keys, self._on, "left").select(
            *table.columns, output_col
        )

    def thin(self, table: DataFrame) -> DataFrame:
        """Prefilter to matching rows, allowing false positives. Rows with equal keys are kept or dropped together."""
        if self._filter:
            return self.flag(table, "_wanted").filter("_wanted").drop("_wanted")
        return table.join(broadcast(self._keys), self._on, "left_semi").select(
            *table.columns
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key, scanning the table once.

        With a Bloom filter, the output of :meth:`thin` is materialized and then joined, so select columns first.
        """
        candidates = self.thin(table)
        if not self._filter:
            return candidates
        return lookup(
            materialize_for_lookups(candidates, self._keys),
            self._keys,
            self._on,
            "left_semi",
        ).select(*table.columns)

    def wide_rows_of(self, table: DataFrame) -> DataFrame:
        """Like :meth:`rows_of`, but for rows that are too large to shuffle, such as whole files.

        A scan of only the key columns finds the Bloom filter's false positives. There are few, if any, so they
        are removed with a broadcast anti join.
        """
        candidates = self.thin(table)
        if not self._filter:
            return candidates
        unmatched_keys = (
            candidates.select(*self._on)
            .distinct()
            .join(self._keys, self._on, "left_anti")
        )
        false_positives = ScratchSpace(table.sparkSession, "keys").materialize(
            unmatched_keys
        )
        return (
            candidates
            if false_positives.isEmpty()
            else purge_keys(candidates, false_positives)
        )


def lookup_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``table`` to the distinct ``keys``, preserving duplicate rows; see :class:`KeySet`."""
    cast_keys = [
        col(name).try_cast(table.schema[name].dataType) for name in keys.columns
    ]
    return KeySet(keys.select(*cast_keys)).rows_of(table)


def purge_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``table`` against the distinct ``keys``; rows with null keys are kept."""
    return lookup(table, keys, keys.columns, "left_anti").select(*table.columns)


def attach_child_counts(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    output_col: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``output_col`` with each parent's number of child rows, or 0 if it has none.

    Children are aggregated before the join, so a parent with millions of them joins to one row.
    """
    counts = children.groupBy(*on).agg(count("*").alias(output_col))
    joined = lookup(parents, counts, on, spread_by=spread_by)
    return joined.withColumn(output_col, coalesce(output_col, lit(0)))
