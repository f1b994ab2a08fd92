"""Find the rows that differ between two large, mostly identical tables.

Each row is hashed once into a narrow digest table and assigned to a *hash range*. A range's summary is its row
count and hash sums, so it is independent of row order and file layout. Ranges with matching summaries are
pruned. The others are split and summarized again until each holds only a few rows, and only those rows are
shuffled and compared in full.

Ranges hash the whole row rather than a key, so one mismatch under a hot key does not shuffle all of its rows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    least,
    lit,
    map_entries,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from plumbline.functions.logic import any_of, is_not_true, first_matching_label
from plumbline.functions.text import null_to_blank
from plumbline.operators.joins import KeySet
from plumbline.operators.sets import union_feeds
from plumbline.storage import ScratchSpace

SOURCE, REPLICA = "source", "replica"

_HASH_BITS = 64
_MIN_SPLIT_BITS = 4
_RANGE_ROWS = 8

# Every task shuffles one summary per range, so the range count scales with table size and is capped.
_FEWEST_SUMMARIES = 1 << 10
_MOST_SUMMARIES = 1 << 16
_ROWS_PER_SUMMARY = 1_000


class TableComparison(NamedTuple):
    """The result of :func:`compare_tables`.

    Attributes:
        unpaired: Each distinct ``row``, as a struct, of which one ``side`` has more ``copies`` than the other.
        cleared: The number of rows, across both tables, that were matched by summaries alone.
        compared: The number of rows, across both tables, that had to be compared in full.
    """

    unpaired: DataFrame
    cleared: int
    compared: int


def compare_tables(
    source: DataFrame,
    replica: DataFrame,
    summaries: int | None = None,
    rows_per_range: int = _RANGE_ROWS,
) -> TableComparison:
    """Compare two tables with the same columns, matching equal rows one to one.

    Equality is null-safe. Each pass computes about ``summaries`` range summaries (by default scaled to the table
    size), or 16 per mismatched range if that is more. Splitting stops once the mismatched ranges average at most
    ``rows_per_range`` rows. A difference is missed only on a hash collision, which has a probability of about
    2**-96 per range.
    """
    candidates, n_cleared, n_compared = _find_candidate_mismatches(
        source, replica, summaries, rows_per_range
    )
    excess = F.col("excess")
    unmatched = (
        candidates.groupBy("row")
        .agg(F.sum("sign").alias("excess"))
        .filter(excess != 0)
        .select(
            "row",
            when(excess > 0, SOURCE).otherwise(REPLICA).alias("side"),
            F.abs(excess).alias("copies"),
        )
    )
    return TableComparison(unmatched, n_cleared, n_compared)


def mismatched_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys found on only one side (null-safe), with ``outcome`` missing or surplus.

    Equivalent to :func:`plumbline.operators.reconcile.reconcile_keys` without the matches, but most keys with equal
    counts on both sides are pruned before the shuffle. Each side is computed twice.
    """
    candidates, _, _ = _find_candidate_mismatches(
        source.select(*keys), target.select(*keys), None, _RANGE_ROWS
    )
    sign_bounds = candidates.groupBy("row").agg(
        F.min("sign").alias("least"), F.max("sign").alias("greatest")
    )
    outcome = when(F.col("least") > 0, "missing").otherwise("surplus")
    return sign_bounds.filter("least = greatest").select(
        "row.*", outcome.alias("outcome")
    )


def _find_candidate_mismatches(
    source: DataFrame, replica: DataFrame, summaries: int | None, rows_per_range: int
) -> tuple[DataFrame, int, int]:
    """Return the signed rows in mismatched ranges, the pruned row count and the remaining row count."""
    if sorted(source.dtypes) != sorted(replica.dtypes):
        raise ValueError(
            f"the tables differ in their columns: {sorted(set(source.dtypes) ^ set(replica.dtypes))}"
        )
    reordered = replica.select(
        *(f"`{name.replace('`', '``')}`" for name in source.columns)
    )
    hashed = _with_hashes_and_sign(source, 1).unionByName(
        _with_hashes_and_sign(reordered, -1)
    )
    scratch = ScratchSpace(source.sparkSession, "digests")
    digests = scratch.materialize(hashed.drop("row"))
    n_rows = n_summarized = digests.count()
    summaries = summaries or min(
        max(n_rows // _ROWS_PER_SUMMARY, _FEWEST_SUMMARIES), _MOST_SUMMARIES
    )

    # Distinct rows hash uniformly, so an oversized range holds duplicates, which splitting cannot separate.
    range_stats = [
        F.count("*"),
        F.sum("rows"),
        avg(least("rows", lit(2 * rows_per_range))),
    ]
    prefix_bits, n_ranges = 0, 1
    while True:
        prefix_bits += max((summaries // n_ranges).bit_length() - 1, _MIN_SPLIT_BITS)
        differing = scratch.materialize(
            _differing_ranges(_with_hash_range(digests, prefix_bits))
        )
        n_ranges, n_candidates, avg_rows = (
            stat or 0 for stat in differing.agg(*range_stats).first()
        )
        candidate_ranges = KeySet(differing.select("range"))
        if avg_rows <= rows_per_range or n_rows < 1 << prefix_bits:
            break
        if 2 * n_candidates < n_summarized:
            digests = scratch.materialize(
                candidate_ranges.thin(_with_hash_range(digests, prefix_bits))
            )
            n_summarized = n_candidates
    return (
        (
            candidate_ranges.thin(_with_hash_range(hashed, prefix_bits))
            if n_ranges
            else hashed.limit(0)
        ),
        n_rows - n_candidates,
        n_candidates,
    )


def _with_hashes_and_sign(df: DataFrame, sign: int) -> DataFrame:
    """Pack each row into a ``row`` struct and add two independent hashes (``place``, ``check``) and ``sign``."""
    inputs = list(_hash_inputs(F.col("row"), df.schema))
    hashes = {name: xxhash64(lit(name), *inputs) for name in ("place", "check")}
    return df.select(struct("*").alias("row")).withColumns(hashes | {"sign": lit(sign)})


def _hash_inputs(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield null-safe hash inputs. Spark's hashes skip nulls, so (a, null) and (null, a) would otherwise collide."""
    yield value.isNull()
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        value, data_type = sort_array(map_entries(value)), ArrayType(entry_type)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _hash_inputs(value[field.name], field.dataType)
    elif isinstance(data_type, ArrayType):
        yield transform(
            value,
            lambda element: xxhash64(*_hash_inputs(element, data_type.elementType)),
        )
    else:
        yield value


def _with_hash_range(df: DataFrame, prefix_bits: int) -> DataFrame:
    return df.withColumn("range", shiftright("place", _HASH_BITS - prefix_bits))


def _differing_ranges(digests: DataFrame) -> DataFrame:
    """Return the ranges whose counts or hash sums differ between the sides, with their row count in ``rows``.

    Hashes are summed as 32-bit halves, which allows billions of rows. An overflowing sum counts as a mismatch.
    """
    hash_halves = [
        shiftright(shiftleft(name, shift), 32)
        for name in ("place", "check")
        for shift in (0, 32)
    ]
    signed_sums = [try_sum(F.col("sign") * term) for term in (lit(1), *hash_halves)]
    summaries = digests.groupBy("range").agg(
        F.count("*").alias("rows"),
        any_of(is_not_true(signed_sum == 0) for signed_sum in signed_sums).alias(
            "differs"
        ),
    )
    return summaries.filter("differs").drop("differs")


def differences_by_key(
    source: DataFrame, unpaired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in the materialized ``unpaired`` rows, treating null string keys as ``''``.

    ``source_rows`` and ``replica_rows`` count all rows for the key, ``only_source`` and ``only_replica`` count the
    unmatched ones, and ``outcome`` is missing, surplus or changed. Only the source's key columns are rescanned,
    since the replica's count can be derived from the other three.
    """

    def select_key_and_counts(df: DataFrame, **counts: Column) -> DataFrame:
        key_cols = [F.col("row")[key] for key in keys]
        string_flags = [
            isinstance(source.schema[key].dataType, StringType) for key in keys
        ]
        normalized = [
            (null_to_blank(col) if is_string else col).alias(key)
            for key, col, is_string in zip(keys, key_cols, string_flags)
        ]
        return df.select(
            struct(*normalized).alias("key"),
            *[count.alias(name) for name, count in counts.items()],
        )

    side_counts = {
        f"only_{side}": when(F.col("side") == side, F.col("copies"))
        for side in (SOURCE, REPLICA)
    }
    unmatched_counts = select_key_and_counts(unpaired, **side_counts)
    source_counts = select_key_and_counts(
        source.select(struct("*").alias("row")), rows=lit(1)
    )
    affected_keys = KeySet(
        unmatched_counts.select(xxhash64("key").alias("hash")).distinct()
    )
    combined = union_feeds(
        [
            unmatched_counts,
            affected_keys.thin(source_counts.withColumn("hash", xxhash64("key"))),
        ]
    )
    totals = combined.groupBy("key").agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in ("rows", *side_counts)]
    )
    only_source, only_replica = map(F.col, side_counts)
    return totals.filter(only_source + only_replica > 0).select(
        "key.*",
        F.col("rows").alias("source_rows"),
        (F.col("rows") - only_source + only_replica).alias("replica_rows"),
        *side_counts,
        first_matching_label(
            {"missing": only_replica == 0, "surplus": only_source == 0}, "changed"
        ).alias("outcome"),
    )
