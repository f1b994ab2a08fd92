"""Versioned table writers that are safe to rerun, and their corresponding readers.

Writers never overwrite or delete data. Each table write adds a ``version=<n>`` folder, and readers use
the latest committed version. A rerun therefore replaces a table atomically, without affecting
concurrent readers of the previous version.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import StringType, StructType

from plumbline.storage import list_current_versions, exists, join_path, next_version

# Spark writes '' and null to the same partition folder and reads both back as null.
_EMPTY_PARTITION = "__EMPTY__"

_FOLDER_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def _replace_partition_values(
    df: DataFrame, by: Sequence[str], old: str, new: str
) -> DataFrame:
    string_columns = [
        name for name in by if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.replace(old, new, string_columns) if string_columns else df


def _build_writer(df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    writer = _replace_partition_values(df, by, "", _EMPTY_PARTITION).write.partitionBy(
        *by
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def partition_path(path: str, **partition: str | int) -> str:
    """Return the path of an independently versioned table partition, such as one run's findings."""
    for value in partition.values():
        if not _FOLDER_NAME.fullmatch(str(value)):
            raise ValueError(f"{value!r} cannot name a partition folder")
    return join_path(path, *(f"{name}={value}" for name, value in partition.items()))


def write_folder(df: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write a Parquet table, partitioned by ``by``, into a folder that does not exist yet."""
    _build_writer(df, by).parquet(folder)


def write_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> str:
    """Write the next version of a Parquet table, partitioned by ``by``, and return its folder.

    There is no shuffle: each task writes its own rows into the partition folders, so a large
    partition is written in parallel.
    """
    folder = next_version(df.sparkSession, path)
    write_folder(df, folder, by)
    return folder


def read_folders(
    spark: SparkSession,
    path: str,
    folders: Sequence[str],
    schema: StructType | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Read the given folders of the table at ``path``; return an empty DataFrame if there are none."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.schema(schema)
    df = (reader.option("basePath", path) if folders else reader).parquet(*folders)
    return _replace_partition_values(df, by, _EMPTY_PARTITION, "").select(*schema.names)


def read_current_version(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    by: Sequence[str] = (),
    parts: Sequence[str] = (),
) -> DataFrame:
    """Read a table's current version; return an empty DataFrame if the table does not exist.

    For a table versioned per partition, ``parts`` provides a glob for each level of
    :func:`partition_path`, such as ``run_id=*``.
    """
    return read_folders(
        spark, path, list_current_versions(spark, join_path(path, *parts)), schema, by
    )


def read_append_only_table(
    spark: SparkSession, path: str, schema: StructType | str, by: Sequence[str] = ()
) -> DataFrame:
    """Read an unversioned, append-only table; return an empty DataFrame if it does not exist."""
    return read_folders(spark, path, [path] if exists(spark, path) else [], schema, by)


def write_json_lines(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write one JSON object per row, partitioned by ``by``, including null fields."""
    _build_writer(df, by).json(
        next_version(df.sparkSession, path), ignoreNullFields=False
    )


def write_json_envelopes(
    stored_df: DataFrame,
    path: str,
    by: Sequence[str],
    json_column: str,
    page_size: int = 1_000,
) -> None:
    """Write the JSON strings in ``json_column`` as ``{"value": [...]}`` files, partitioned by ``by``.

    Each file holds at most ``page_size`` records, which avoids collecting an entire group. Pages are
    assigned by row position, so the input must be a materialized table to ensure that a retried task
    reads the same rows in the same order.
    """
    page_id = call_function("div", monotonically_increasing_id(), lit(page_size))
    records_json = array_join(sort_array(collect_list(json_column)), ",")
    pages_df = (
        stored_df.select(*by, json_column, page_id.alias("_page"))
        .groupBy(*by, "_page")
        .agg(concat(lit('{"value":['), records_json, lit("]}")).alias("value"))
        .drop("_page")
    )
    _build_writer(pages_df, by).option("maxRecordsPerFile", 1).text(
        next_version(stored_df.sparkSession, path)
    )
