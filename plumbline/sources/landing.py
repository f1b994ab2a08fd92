"""Read a landing folder into the schema of the ``landed_files`` table.

File metadata is derived from the folder layout::

    feed/<provider>/<entity>/<pull_id>/[<class>-]<page_no>.json or .xml
    raw/<provider>/<entity>/<year>/<month>/<day>/<name>.json
    portal/<region_type>/<region_key>/<name>.csv
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    element_at,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from plumbline.functions.parsing import cast_if_matches, parse_integer
from plumbline.functions.text import blank_to_null
from plumbline.storage import join_path, escape_glob, prefix_pattern

RAW_LISTING_FOLDERS = "raw/*/property"

_PAGE_NAME_PATTERN = r"\A(?:([a-z]+)-)?(\d+)\."
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark's default maxFileAge would ignore files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = timedelta(days=100_000)


def parse_day_from_path() -> Column:
    """Parse the partition date from a raw file's ``file_path``, or return null if it has none."""
    parts = split("file_path", "/")
    day = array_join(F.slice(parts, 4, 3), "-")
    return when(
        size(parts) > 6, cast_if_matches(day, r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "date")
    )


def stream_landing_folder(
    spark: SparkSession,
    root: str,
    folder_glob: str,
    files_per_batch: int | None = None,
    max_file_age: timedelta | None = None,
) -> DataFrame:
    """Stream one row per file from the folders under ``root`` that match ``folder_glob``.

    ``landed_at`` is the file's modification time and ``size_bytes`` its length. Files outside the expected layout
    get their top-level folder as ``channel``, so no decoder selects them. Invalid UTF-8 bytes are replaced so
    that a corrupt file is quarantined instead of failing the read.

    A file is opened only if its ``payload`` is used and it passes any size filter. Files must appear atomically:
    upload each under a name that starts with ``_`` or ``.``, which Spark ignores, and then rename it.
    """
    relative_path = regexp_replace("path", prefix_pattern(spark, root), "")
    parts = split(relative_path, "/")
    channel = parts[0]
    file_name = element_at(parts, -1)

    def when_channel_in(channels: str, value: Column) -> Column:
        return when(channel.isin(channels.split()), value)

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    reader = reader.option(
        "maxFileAge",
        f"{(max_file_age or _UNLIMITED_FILE_AGE) // timedelta(seconds=1)}s",
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(join_path(escape_glob(root), folder_glob)).select(
        relative_path.alias("file_path"),
        channel.alias("channel"),
        lower(substring_index(file_name, ".", -1)).alias("file_format"),
        when_channel_in("feed raw", get(parts, 1)).alias("provider"),
        coalesce(when_channel_in("feed raw", get(parts, 2)), lit("property")).alias(
            "entity"
        ),
        when_channel_in(
            "feed", blank_to_null(regexp_extract(file_name, _PAGE_NAME_PATTERN, 1))
        ).alias("feed_class"),
        when_channel_in("feed", parse_integer(get(parts, 3), "bigint")).alias(
            "pull_id"
        ),
        when_channel_in(
            "feed", parse_integer(regexp_extract(file_name, _PAGE_NAME_PATTERN, 2))
        ).alias("page_no"),
        when_channel_in("portal", get(parts, 1)).alias("region_type"),
        when_channel_in("portal", get(parts, 2)).alias("region_key"),
        col("modificationTime").alias("landed_at"),
        col("length").alias("size_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("payload"),
    )
