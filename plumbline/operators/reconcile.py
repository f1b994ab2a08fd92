"""Reconciliation of a source and a target that should contain the same entities.

*Missing* always means in the source but not in the target; *surplus* is the reverse. Duplicates are
aggregated on each side before joining, so no join here fans out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from plumbline.functions.logic import (
    ColumnOrName,
    any_of,
    column,
    first_matching_label,
    is_true,
)
from plumbline.operators.joins import lookup
from plumbline.operators.sets import flag_key_presence, tagged_union


def align_by_key(
    source: DataFrame, target: DataFrame, keys: Sequence[str], surplus: bool = True
) -> DataFrame:
    """Join two DataFrames with unique keys and set ``outcome`` to matched, missing or surplus.

    Non-key columns from both sides are kept and must have distinct names. ``surplus=False`` uses
    a left join, which excludes keys found only in the target.
    """
    joined = source.withColumn("_in_source", lit(True)).join(
        target.withColumn("_in_target", lit(True)),
        list(keys),
        "full" if surplus else "left",
    )
    outcome = first_matching_label(
        {"missing": col("_in_target").isNull(), "surplus": col("_in_source").isNull()},
        "matched",
    )
    return joined.withColumn("outcome", outcome).drop("_in_source", "_in_target")


def reconcile_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    mask: DataFrame | None = None,
) -> DataFrame:
    """Classify each source or target key as matched, missing, masked or surplus.

    Any input may have duplicate keys; ``target_rows`` is the target's row count per key. A missing
    key found in ``mask`` is reported as masked. The mask never affects matched or surplus keys.
    """
    inputs = {"source": source, "target": target} | (
        {} if mask is None else {"mask": mask}
    )
    side = col("_side")
    key_stats = (
        tagged_union({name: df.select(*keys) for name, df in inputs.items()}, "_side")
        .groupBy(*keys)
        .agg(
            bool_or(side == "source").alias("_in_source"),
            bool_or(side == "mask").alias("_masked"),
            count_if(side == "target").alias("target_rows"),
        )
    )
    in_source = col("_in_source")
    in_target = col("target_rows") > 0
    outcome = first_matching_label(
        {
            "matched": in_source & in_target,
            "surplus": in_target,
            "masked": col("_masked"),
        },
        "missing",
    )
    return key_stats.filter(in_source | in_target).select(
        *keys, outcome.alias("outcome"), "target_rows"
    )


def reconcile_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the null-safe symmetric difference of distinct rows, labeled missing or surplus."""
    presence = flag_key_presence(
        {"_in_source": source, "_in_target": target}, source.columns
    )
    outcome = when(col("_in_source"), "missing").otherwise("surplus")
    return presence.filter(col("_in_source") != col("_in_target")).select(
        *source.columns, outcome.alias("outcome")
    )


def reconcile_child_counts(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``expected`` and ``actual`` count columns differ.

    ``outcome`` is missing or surplus if the key is on one side only, otherwise too_few or too_many.
    ``difference`` is actual minus expected.
    """
    difference = col("actual") - col("expected")
    outcome = first_matching_label(
        {"too_few": difference < 0, "too_many": difference > 0}, col("outcome")
    )
    return (
        align_by_key(expected, actual, keys)
        .select(
            *keys,
            outcome.alias("outcome"),
            col("expected").cast("long"),
            col("actual").cast("long"),
            difference.cast("long").alias("difference"),
        )
        .filter(col("outcome") != "matched")
    )


def reconcile_fields(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    surplus: bool = True,
) -> DataFrame:
    """Return one row with ``field``, ``expected`` and ``actual`` per key and mismatched field.

    Both inputs must have one row per key. Values are compared in their original types using
    null-safe equality and reported as strings. A key found on one side only produces a single row
    whose ``field`` is missing or surplus.
    """
    aligned = align_by_key(
        expected.select(*keys, struct(*fields).alias("_expected")),
        actual.select(*keys, struct(*fields).alias("_actual")),
        keys,
        surplus,
    )

    def build_diff(
        field: Column, expected_value: Column, actual_value: Column
    ) -> Column:
        return struct(
            field.alias("field"),
            expected_value.cast("string").alias("expected"),
            actual_value.cast("string").alias("actual"),
        )

    is_unmatched = col("outcome") != "matched"
    cases = [(is_unmatched, build_diff(col("outcome"), lit(None), lit(None)))]
    for field in fields:
        expected_value, actual_value = col("_expected")[field], col("_actual")[field]
        cases.append(
            (
                ~is_unmatched & ~expected_value.eqNullSafe(actual_value),
                build_diff(lit(field), expected_value, actual_value),
            )
        )
    return (
        aligned.filter(any_of(condition for condition, _ in cases))
        .select(
            *keys, inline(array(*[when(condition, diff) for condition, diff in cases]))
        )
        .filter(col("field").isNotNull())
    )


def reconcile_multisets(
    parents: DataFrame,
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compare each key's child rows as multisets of ``value_columns``, using null-safe equality.

    Target rows are keyed by ``keys`` and source rows by ``join_keys``; ``parents`` maps between them, with
    one row per key. Every key with rows on either side gets ``source_rows``, ``target_rows``, ``same`` and
    ``incomplete`` (a source row has a null value).

    Both sides are aggregated to counts per value, and only the target's values are looked up in the source.
    This keeps the cost linear even when many parents share a join key that has many rows. Parents with no
    child rows on either side are dropped at their first join.
    """

    def count_values(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
        return df.groupBy(*group_by, struct(*value_columns).alias("_value")).agg(
            count("*").alias(name)
        )

    source_counts = count_values(source, join_keys, "_wanted")
    source_totals = source_counts.groupBy(*join_keys).agg(
        F.sum("_wanted").alias("source_rows"),
        bool_or(any_of(col("_value")[name].isNull() for name in value_columns)).alias(
            "incomplete"
        ),
    )
    key_mapping = parents.select(*dict.fromkeys([*keys, *join_keys]))
    target_counts = count_values(target, keys, "_found").join(
        key_mapping, list(keys), "left"
    )
    comparison = (
        lookup(target_counts, source_counts, [*join_keys, "_value"], spread_by=keys)
        .groupBy(*keys)
        .agg(
            F.sum("_found").alias("target_rows"),
            bool_and(col("_found").eqNullSafe(col("_wanted"))).alias("_agree"),
        )
    )
    is_equal = is_true("_agree") & (col("source_rows") == col("target_rows"))
    return (
        lookup(key_mapping, source_totals, join_keys, "inner", spread_by=keys)
        .join(comparison, list(keys), "full")
        .fillna(0, ["source_rows", "target_rows"])
        .select(
            *keys,
            "source_rows",
            "target_rows",
            is_equal.alias("same"),
            is_true("incomplete").alias("incomplete"),
        )
    )


def classify_count_drift(
    source: ColumnOrName, target: ColumnOrName, full_set_size: int
) -> Column:
    """Classify the difference between two child counts, separating special cases from ordinary drift.

    Returns the first matching label: target_only (the source count is zero), match, zero (the target
    count is zero), placeholder (the target is below ``full_set_size`` but the source is not),
    surplus, missing.
    """
    source, target = column(source), column(target)
    return first_matching_label(
        {
            "target_only": source == 0,
            "match": target == source,
            "zero": target == 0,
            "placeholder": (target < full_set_size) & (source >= full_set_size),
            "surplus": target > source,
        },
        "missing",
    )
