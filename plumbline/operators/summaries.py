"""Counts, rollups, data profiles and the quality gates based on them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from plumbline.functions.logic import (
    all_of,
    any_of,
    first_matching_label,
    is_true,
    percent,
)
from plumbline.functions.text import null_to_blank
from plumbline.operators.sets import tagged_union, union_feeds

TOTAL = "ALL"


@dataclass(frozen=True)
class GateThresholds:
    """Maximum mismatch percentage and count allowed by a quality gate."""

    ratio_pct: float = 1.0
    count: int = 500


def aggregate_grouping_sets(
    df: DataFrame, groupings: Sequence[Sequence[str]], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate over multiple grouping sets in one pass, setting rolled-up columns to ``ALL``."""
    group_columns = list(
        dict.fromkeys(name for grouping in groupings for name in grouping)
    )
    rollup_columns = [
        name
        for name in group_columns
        if not all(name in grouping for grouping in groupings)
    ]
    grouped = df.groupingSets(
        [list(grouping) for grouping in groupings], *group_columns
    ).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        *[F.grouping(name).alias(f"_over_{name}") for name in rollup_columns],
    )
    labeled_columns = {
        name: when(col(f"_over_{name}") == 1, TOTAL).otherwise(col(name))
        for name in rollup_columns
    }
    return grouped.withColumns(labeled_columns).select(*group_columns, *aggregates)


def rollup_findings(
    findings: DataFrame,
    keys: Sequence[str],
    rollup_columns: Sequence[str],
    count_column: str = "findings",
) -> DataFrame:
    """Count rows by ``keys`` and ``rollup_columns``, with subtotals over the latter from right to left.

    Rows are pre-aggregated before the rollup, so only the counts are replicated for each
    grouping level.
    """
    counts = findings.groupBy(*keys, *rollup_columns).agg(F.count("*").alias("_rows"))
    levels = [
        [*keys, *rollup_columns[:depth]] for depth in range(len(rollup_columns), -1, -1)
    ]
    return aggregate_grouping_sets(counts, levels, {count_column: F.sum("_rows")})


def count_where(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count matching rows per key in a single pass, with one output column per condition."""
    return df.groupBy(*keys).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def collapse_unflagged_rows(
    df: DataFrame, id_columns: Sequence[str], is_flagged: Column
) -> DataFrame:
    """Keep flagged rows and aggregate the rest into counts by setting their ``id_columns`` to null.

    ``weight`` is the number of input rows each output row represents. A single pass produces both a check's
    findings and its totals, in a table only slightly larger than the findings.
    """
    with_null_ids = df.withColumns(
        {name: when(is_flagged, col(name)) for name in id_columns}
    )
    return with_null_ids.groupBy(*df.columns).agg(F.count("*").alias("weight"))


def weighted_count_where(
    collapsed: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute a weighted :func:`count_where` over the output of :func:`collapse_unflagged_rows`.

    Each metric is either a condition to count or a numeric expression to sum.
    """
    totals = [
        F.sum(metric.cast("long") * col("weight")).alias(name)
        for name, metric in metrics.items()
    ]
    return collapsed.groupBy(*keys).agg(*totals).fillna(0, list(metrics))


def reindex_counts(expected_keys: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Reindex ``counts`` to ``expected_keys``, zero-filling missing keys and dropping unexpected ones."""
    count_columns = [
        name
        for name, data_type in counts.dtypes
        if data_type == "bigint" and name != key
    ]
    return expected_keys.join(counts, key, "left").fillna(0, count_columns)


def misalignment_gate(
    counts: DataFrame,
    key: str,
    in_ratio: Sequence[str],
    capped: Sequence[str],
    limits: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Add ``ratio_pct``, ``passed`` and a total row to per-key counts.

    The ratio is the sum of the ``in_ratio`` counts as a percentage of ``source_count``. A row
    passes if the ratio and each ``capped`` count are within ``limits``. An empty source has a null
    ratio and fails, because receiving no data is also an outage. The total row additionally
    requires every key to pass.
    """
    count_columns = [name for name in counts.columns if name != key]
    ratio = percent(sum(col(name) for name in in_ratio), "source_count")
    within_limits = is_true(ratio <= limits.ratio_pct) & all_of(
        col(name) <= limits.count for name in capped
    )
    summary = aggregate_grouping_sets(
        counts.withColumn("_within", within_limits),
        [[key], []],
        {name: F.sum(name) for name in count_columns}
        | {"_all_within": bool_and("_within")},
    )
    passed = within_limits & col("_all_within")
    return summary.select(
        key, *count_columns, ratio.alias("ratio_pct"), passed.alias("passed")
    )


def reconcile_verdict(count_limit: int) -> Column:
    """Return pass, warn or fail based on ``source_count``, ``missing``, ``surplus`` and ``keyless``.

    The result depends on key-level differences: equal totals do not pass if the keys differ.
    """
    max_mismatches = greatest("missing", "surplus")
    is_invalid = (col("keyless") > 0) | (col("source_count") == 0)
    return first_matching_label(
        {
            "fail": is_invalid | (max_mismatches > count_limit),
            "warn": max_mismatches > 0,
        },
        "pass",
    )


def profile_categories(
    df: DataFrame,
    keys: Sequence[str],
    profiles: Mapping[str, Sequence[str]],
    id_column: str,
) -> DataFrame:
    """Group by each named list of columns and return ``profile``, ``members`` and ``first_id``."""
    categories = list(
        dict.fromkeys(name for columns in profiles.values() for name in columns)
    )
    category_counts = df.groupBy(*keys, *categories).agg(
        F.count("*").alias("_rows"), F.min(id_column).alias("_first")
    )
    profile = first_matching_label(
        {
            label: all_of(
                F.grouping(name) == int(name not in columns) for name in categories
            )
            for label, columns in profiles.items()
        }
    )
    return aggregate_grouping_sets(
        category_counts,
        [[*keys, *columns] for columns in profiles.values()],
        {"profile": profile, "members": F.sum("_rows"), "first_id": F.min("_first")},
    ).select(*keys, "profile", *categories, "members", "first_id")


def key_multiplicity(
    df: DataFrame,
    keys: Sequence[str],
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Find string keys that have an empty component (``keyless``) or are duplicated (``repeated``).

    ``rows`` is the row count per key. Null components are reported as ``''``. ``extra_aggregates``
    are also computed for each key.
    """
    has_empty_key = any_of(col(key) == "" for key in keys)
    return (
        df.withColumns({key: null_to_blank(key) for key in keys})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            *[
                aggregate.alias(name)
                for name, aggregate in (extra_aggregates or {}).items()
            ],
        )
        .withColumn(
            "problem",
            first_matching_label(
                {"keyless": has_empty_key, "repeated": col("rows") > 1}
            ),
        )
        .filter(col("problem").isNotNull())
    )


def estimate_overlap(
    stores: Mapping[str, DataFrame],
    group_column: str,
    keys: Sequence[str],
    union_column: str,
) -> DataFrame:
    """Estimate distinct key counts for each store and their union, by ``group_column`` and in total.

    Each task reduces its rows to theta sketches of at most 2**14 hashes, so no keys are shuffled.
    Counts up to that size are exact; larger ones have a standard error of 0.8%. A sketch keeps the
    smallest hashes, so row order and duplicates do not affect it.
    """
    lg_nom_entries = lit(14)
    hashes = {
        name: store.select(group_column, xxhash64(*keys).alias("_hash"))
        for name, store in stores.items()
    }
    sketches = (
        tagged_union(hashes, "_store")
        .groupBy(group_column, "_store")
        .agg(theta_sketch_agg("_hash", lg_nom_entries).alias("_sketch"))
    )

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, lg_nom_entries))

    sketch = col("_sketch")
    estimates = {
        name: estimate_distinct(when(col("_store") == name, sketch)) for name in stores
    }
    # Add a placeholder row with a null group so the total row exists even when all stores are empty.
    padded = union_feeds(
        [sketches, sketches.sparkSession.range(1, numPartitions=1).select()]
    )
    return aggregate_grouping_sets(
        padded,
        [[group_column], []],
        estimates | {union_column: estimate_distinct(sketch)},
    ).dropna(subset=group_column)
