"""Set operations on keys and keyed unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    max_by,
    struct,
)

from plumbline.operators.ranking import number_rows


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames with :func:`union_feeds`, recording each input's name in ``tag_column``."""
    return union_feeds(df.withColumn(tag_column, lit(name)) for name, df in dfs.items())


def keys_except(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``left``, which has one row per key, against the keys of ``right``."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti")


def keys_intersect(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``left``, which has one row per key, against the keys of ``right``."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_semi")


def flag_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to ``left`` (one row per key), indicating whether the key exists in ``right``."""
    right_keys = right.select(*keys).distinct().withColumn(flag_column, lit(True))
    return left.join(right_keys, list(keys), "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def flag_key_presence(
    stores: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct key with a presence flag for each store; null keys compare equal.

    Uses a single aggregation instead of a chain of outer joins, regardless of the number of stores.
    """
    tagged = tagged_union(
        {name: store.select(*keys) for name, store in stores.items()}, "_store"
    )
    flags = [bool_or(col("_store") == name).alias(name) for name in stores]
    return tagged.groupBy(*keys).agg(*flags)


def distinct_rows(
    df: DataFrame, columns: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``count_column``."""
    return df.groupBy(*columns).agg(count("*").alias(count_column))


def merge_by_precedence(
    dfs: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Merge DataFrames by key, with later inputs overwriting the entire record, including with nulls.

    Within an input, the row with the highest ``order_by`` value is kept. The ``records`` column counts
    the rows merged into each result. If an input already has that column, its counts are carried
    forward, so a previous result can be merged incrementally with new data.
    """
    combined = union_feeds(
        df.withColumns(
            {"_rank": lit(rank)}
            | ({} if "records" in df.columns else {"records": lit(1)})
        )
        for rank, df in enumerate(dfs)
    )
    value_columns = [
        name for name in combined.columns if name not in {*keys, "_rank", "records"}
    ]
    top_record = max_by(struct(*value_columns), struct("_rank", *order_by))
    return (
        combined.groupBy(*keys)
        .agg(top_record.alias("_winner"), F.sum("records").alias("records"))
        .select(*keys, "_winner.*", "records")
    )


def order_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Deduplicate rows and number each key's versions, adding ``copies`` and ``version_no``.

    Versions are numbered in ascending ``order_by`` order, nulls last. Rows with equal ``keys`` and
    ``order_by`` values must be exact duplicates. ``lag_columns`` is passed to
    :func:`plumbline.operators.ranking.number_rows`.
    """
    sort_order = [asc_nulls_last(name) for name in order_by]
    return number_rows(
        distinct_rows(df, df.columns), keys, sort_order, "version_no", lag_columns
    )
