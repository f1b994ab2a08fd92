"""Helpers for arrays and schemaless records stored as maps."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from plumbline.functions.logic import ColumnOrName, column, bind_value


def array_length(items: ColumnOrName) -> Column:
    """Return the number of elements in an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))


def first_match(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)


def get_field_names(record: ColumnOrName, fold_case: bool = False) -> Column:
    """Return a parsed JSON map's keys in reverse order, optionally lowercased, for :func:`get_field_value`.

    Keys may be duplicated, especially after case folding, and a Spark map cannot be rebuilt with
    duplicate keys. They are therefore kept in an array alongside the map.
    """
    names = reverse(map_keys(record))
    return transform(names, lambda name: lower(name)) if fold_case else names


def get_field_value(record: ColumnOrName, names: ColumnOrName, name: Column) -> Column:
    """Return the last value in a parsed JSON map whose entry in ``names`` equals ``name``, or null."""
    position_from_end = array_position(names, name).cast("int")
    return get(map_values(record), array_size(names) - position_from_end)


def upsert_fields(record: Column, updates: Mapping[str, Column]) -> Column:
    """Set text fields of a ``map<string,variant>`` record, adding those that it lacks."""
    unchanged_fields = map_filter(record, lambda name, _: ~name.isin(*updates))
    updated_fields = map_from_arrays(
        array(*map(lit, updates)),
        array(*[value.cast("variant") for value in updates.values()]),
    )
    return map_concat(unchanged_fields, updated_fields)


def replace_fields(record: Column, updates: Mapping[str, Column]) -> Column:
    """Like :func:`upsert_fields`, but only update existing fields."""
    return map_filter(
        upsert_fields(record, updates),
        lambda name, _: array_contains(map_keys(record), name),
    )


def deduplicate_map_keys(record: Column) -> Column:
    """Deduplicate a parsed JSON map, keeping the last value for each key."""
    return build_map_keep_last(map_keys(record), map_values(record))


def build_map_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from ``keys`` and ``values``, keeping the last value for each key."""

    def build_map(bound_keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return (
                array_position(reverse(bound_keys), entry["key"])
                == size(bound_keys) - index
            )

        entries = zip_with(
            bound_keys,
            values,
            lambda key, value: struct(key.alias("key"), value.alias("value")),
        )
        deduplicated_map = map_from_entries(F.filter(entries, is_last_occurrence))
        has_duplicates = array_size(array_distinct(bound_keys)) < array_size(bound_keys)
        return when(has_duplicates, deduplicated_map).otherwise(
            map_from_arrays(bound_keys, values)
        )

    return bind_value(keys, build_map)


def find_non_increasing(values: ColumnOrName, lower_bound: float) -> Column:
    """Summarize violations of strictly increasing order as ``struct<count, first>``.

    A value is a violation unless it exceeds both ``lower_bound`` and every earlier value. Nulls are
    skipped but still occupy a position; ``first`` is the 1-based position of the first violation.
    The array is aggregated within its row, so no shuffle is needed.
    """

    def make_state(seen: Column, peak: Column, count: Column, first: Column) -> Column:
        return struct(
            seen.alias("seen"),
            peak.alias("peak"),
            count.alias("count"),
            first.alias("first"),
        )

    def update_state(acc: Column, value: Column) -> Column:
        is_violation = value <= acc["peak"]
        return make_state(
            acc["seen"] + 1,
            greatest(acc["peak"], value),
            acc["count"] + when(is_violation, 1).otherwise(0),
            coalesce(acc["first"], when(is_violation, acc["seen"] + 1)),
        )

    return aggregate(
        coalesce(column(values), array().cast("array<double>")),
        make_state(lit(0), lit(float(lower_bound)), lit(0), lit(None).cast("int")),
        update_state,
        lambda acc: acc.dropFields("seen", "peak"),
    )
