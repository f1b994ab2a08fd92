"""Extract and profile paths in JSON records, at any depth and without a schema.

A path is ``$``, then ``.name`` for each member and ``[]`` for each element, like ``$.Media[].Order``. Names
are neither escaped nor case-folded. Each record is traversed within its row, so records are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    length,
    lit,
    map_entries,
    posexplode,
    size,
    substr,
    substring_index,
    transform,
    when,
)

from plumbline.functions.json_values import (
    NODES_SCHEMA,
    as_json_array,
    json_type,
    as_json_object,
    nesting_depth,
    make_node,
    parse_json_object,
    as_string,
    expand_descendants,
)
from plumbline.functions.logic import ColumnOrName, any_of, bind_value
from plumbline.functions.parsing import prevent_pushdown


def _member_nodes(path: Column, members: Column) -> Column:
    return transform(
        map_entries(members),
        lambda entry: make_node(concat_ws(".", path, entry.key), entry.value),
    )


def _children(node: Column) -> Column:
    elements = transform(
        as_json_array(node.value),
        lambda value: make_node(concat(node.path, lit("[]")), value),
    )
    return coalesce(
        _member_nodes(node.path, as_json_object(node.value)),
        elements,
        array().cast(NODES_SCHEMA),
    )


def _flatten_nodes(
    members: Column, target_paths: Sequence[str] | None = None
) -> Column:
    """Flatten a record into (``path``, ``value``) nodes, expanding only prefixes of ``target_paths`` if given."""

    def should_expand(node: Column) -> Column:
        return (
            lit(True)
            if target_paths is None
            else any_of(lit(path).startswith(node.path) for path in target_paths)
        )

    def expand_level(level: Column) -> Column:
        return flatten(transform(F.filter(level, should_expand), _children))

    return expand_descendants(
        _member_nodes(lit("$"), members), nesting_depth(members), expand_level
    )


def extract_paths(
    records: DataFrame, json_text: ColumnOrName, paths: Sequence[str]
) -> DataFrame:
    """Return one row per value at any of ``paths``, with ``path``, 1-based ``position``, ``json_type`` and ``value``.

    ``value`` is the text of a string, the original literal of a number or boolean, or null for an object or array.
    Input that is not a JSON object produces no rows.
    """
    if not paths or not all(path.startswith("$.") for path in paths):
        raise ValueError("give one or more paths like $.Media[].Order")

    def enumerate_matches(nodes: Column, path: str) -> Column:
        matches = F.filter(nodes, lambda node: node.path == path)
        return transform(
            matches, lambda node, index: node.withField("position", index + 1)
        )

    def select_matches(nodes: Column) -> Column:
        return concat(
            *(enumerate_matches(nodes, path) for path in dict.fromkeys(paths))
        )

    node = col("_node")
    value_type = json_type(node.value)
    scalar_value = when(
        ~value_type.isin("object", "array"), coalesce(as_string(node.value), node.value)
    )
    return (
        records.withColumn("_members", prevent_pushdown(parse_json_object(json_text)))
        .withColumn(
            "_node",
            explode(bind_value(_flatten_nodes(col("_members"), paths), select_matches)),
        )
        .withColumns(
            {
                "path": node.path,
                "position": node["position"],
                "json_type": value_type,
                "value": scalar_value,
            }
        )
        .drop("_members", "_node")
    )


def profile_paths(
    records: DataFrame, members: Column, group_cols: Sequence[str], seen_at: Column
) -> DataFrame:
    """Profile the records' ``members``, returning one row per ``group_cols``, ``path`` and ``json_type``.

    ``occurrences`` counts values, ``records`` counts the records containing them, and ``first_seen`` and
    ``last_seen`` give their time range. ``type_drift`` is true if the path has multiple non-null types in its group.
    Malformed records, whose ``members`` is null, are counted in a row with a null path.
    """
    typed_paths = transform(
        _flatten_nodes(col("_members")),
        lambda node: concat(json_type(node.value), node.path),
    )
    all_paths = col("_every")
    distinct_paths = col("_distinct")
    position = col("_position")
    # Each record emits its distinct typed paths followed by the full list, or a single list if the two are equal.
    distinct_prefix = when(
        size(distinct_paths) < size(all_paths), distinct_paths
    ).otherwise(array())
    counts = (
        records.select(
            *group_cols,
            seen_at.alias("_seen_at"),
            prevent_pushdown(members).alias("_members")
        )
        .select(
            *group_cols,
            "_seen_at",
            prevent_pushdown(coalesce(typed_paths, array(lit(None)))).alias("_every")
        )
        .withColumn("_distinct", prevent_pushdown(array_distinct(all_paths)))
        .withColumns(
            {
                "_listed": concat(distinct_prefix, all_paths),
                "_n_distinct": size(distinct_paths),
                "_n_head": size(distinct_prefix),
            }
        )
        .select("*", posexplode("_listed").alias("_position", "_sighting"))
        .groupBy(*group_cols, "_sighting")
        .agg(
            count_if(position >= col("_n_head")).alias("occurrences"),
            count_if(position < col("_n_distinct")).alias("records"),
            F.min("_seen_at").alias("first_seen"),
            F.max("_seen_at").alias("last_seen"),
        )
    )
    value_type = substring_index("_sighting", "$", 1)
    path = substr("_sighting", length(value_type) + 1)
    n_types = count_if(col("json_type") != "null").over(
        Window.partitionBy(*group_cols, "path")
    )
    profile = counts.select(
        *group_cols,
        path.alias("path"),
        value_type.alias("json_type"),
        *counts.columns[len(group_cols) + 1 :]
    )
    return profile.withColumn("type_drift", n_types > 1)
