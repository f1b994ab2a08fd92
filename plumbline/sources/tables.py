"""Batch and stream readers for the monitored tables and their exports."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from plumbline.operators.joins import lookup
from plumbline.operators.sets import union_feeds
from plumbline.sources.schemas import SCHEMAS, SERVING_LISTINGS
from plumbline.storage import (
    is_file,
    join_path,
    escape_glob,
    matching_paths,
    prefix_pattern,
)

# The path to a Parquet file or folder, or a DataFrame from any other source.
Source = str | DataFrame


def read_table(
    spark: SparkSession, data_dir: str, name: str, source: Source | None = None
) -> DataFrame:
    """Read a table with its declared schema from ``source``, defaulting to ``<data_dir>/<name>.parquet``.

    Declared columns and nested fields missing from the source are omitted rather than read as null, so a
    job that depends on them fails instead of silently passing its checks.
    """
    if isinstance(source, DataFrame):
        return _conform_to_schema(source, name)
    path = source or _default_table_path(data_dir, name)
    return spark.read.schema(_stored_schema(spark, path, name)).parquet(path)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table that has no declared schema."""
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    source: Source | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_table`, but stream the table's files, oldest first, unless ``source`` is already a stream."""
    if isinstance(source, DataFrame):
        return _conform_to_schema(source, name)
    path = source or _default_table_path(data_dir, name)
    reader = spark.readStream.schema(_stored_schema(spark, path, name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.parquet(path)


def _default_table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.to(_prune_missing_fields(StructType.fromDDL(SCHEMAS[name]), df.schema))


def _stored_schema(spark: SparkSession, path: str, name: str) -> StructType:
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    return _prune_missing_fields(
        declared_schema, parquet_schema(spark, path) or declared_schema
    )


def parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a Parquet table, or None if it has no files yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _prune_missing_fields(declared: DataType, actual: DataType) -> DataType:
    """Recursively drop fields from the declared type that are missing from the actual type."""
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return ArrayType(
            _prune_missing_fields(declared.elementType, actual.elementType)
        )
    if isinstance(declared, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        common_fields = (field for field in declared if field.name in actual_types)
        return StructType(
            [
                StructField(
                    field.name,
                    _prune_missing_fields(field.dataType, actual_types[field.name]),
                )
                for field in common_fields
            ]
        )
    return declared


def filter_by_providers(df: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Filter rows to ``providers``. Keep all rows if the list is empty or there is no provider column."""
    if providers and "provider" in df.columns:
        return df.filter(col("provider").isin(*providers))
    if providers and "current_listing" in df.columns:
        return df.filter(col("current_listing.provider").isin(*providers))
    return df


def scan_documents(
    spark: SparkSession, path: str, schema: str = SERVING_LISTINGS
) -> DataFrame:
    """Read a document collection exported as JSON Lines.

    A malformed line fails the read, because skipping it would report its listing as missing.
    """
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def scan_provider_tables(
    catalog: DataFrame, read_market: Callable[[str], DataFrame]
) -> DataFrame:
    """Union one table per catalog row into a DataFrame with a ``provider`` column.

    ``read_market`` loads the table for a ``market_name``. Tables are unioned by name, with nulls for missing
    columns. Each table needs a separate scan, so prefer :func:`scan_market_folders` for Parquet.
    """
    markets = catalog.select("provider", "market_name").toLocalIterator()
    tables = [
        read_market(market).withColumn("provider", lit(provider))
        for provider, market in markets
    ]
    if not tables:
        raise ValueError("the catalogue names no provider to load")
    # Spark analyzes the whole plan on each union, so pairwise unions are much faster than a sequential chain.
    while len(tables) > 1:
        tables = [union_feeds(tables[i : i + 2]) for i in range(0, len(tables), 2)]
    return tables[0]


def scan_market_folders(catalog: DataFrame, root: str, schema: str) -> DataFrame:
    """Like :func:`scan_provider_tables`, but read the Parquet tables at ``<root>/<market_name>`` with ``schema``.

    Unpartitioned tables share one scan that derives the market from the file path, so the plan does not grow
    with the catalog. Each partitioned table needs a separate scan, because Spark's partition discovery handles
    one root at a time. The read fails if a market has no table.
    """
    spark = catalog.sparkSession
    root_glob = escape_glob(root)
    read_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name != "provider"]
    )

    def read_markets(*names: str) -> DataFrame:
        return spark.read.schema(read_schema).parquet(
            *(join_path(root_glob, escape_glob(name)) for name in names)
        )

    market_providers = catalog.select("provider", "market_name")
    markets = {
        market for (market,) in market_providers.select("market_name").toLocalIterator()
    }
    if not markets:
        raise ValueError("the catalogue names no provider to load")
    partitioned = {
        folder.split("/")[-2]
        for folder in matching_paths(spark, join_path(root_glob, "*", "*=*"))
    }
    separate_scan_markets = {
        market for market in markets if market in partitioned or "/" in market
    }
    tables = (
        [
            scan_provider_tables(
                market_providers.filter(col("market_name").isin(separate_scan_markets)),
                read_markets,
            )
        ]
        if separate_scan_markets
        else []
    )
    if shared_scan_markets := sorted(markets - separate_scan_markets):
        df = read_markets(*shared_scan_markets).withColumn(
            "market_name", _top_level_entry_name(spark, root)
        )
        tables.append(
            lookup(df, market_providers, ["market_name"], "inner").drop("market_name")
        )
    return union_feeds(tables)


def _top_level_entry_name(spark: SparkSession, root: str) -> Column:
    """Extract the first segment below ``root`` from each row's file path. Spark reports URIs, where + is literal."""
    encoded_name = regexp_extract(
        "_metadata.file_path", prefix_pattern(spark, root) + "([^/]+)", 1
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
