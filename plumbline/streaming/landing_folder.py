"""Incremental ingestion from a landing folder with the layout described in :mod:`plumbline.sources.landing`.

The folder is read as a stream of whole files. The checkpoint tracks which files have been ingested, so each load
lists the folder but opens only new files, and Spark's file sink commits their rows exactly once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from plumbline.functions.text import blank_to_null
from plumbline.operators.sets import distinct_rows, union_feeds
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.envelopes import (
    ENVELOPE_FIELDS,
    parse_envelope_records,
    is_production_upload,
)
from plumbline.sources.landing import (
    RAW_LISTING_FOLDERS,
    parse_day_from_path,
    stream_landing_folder,
)
from plumbline.sources.pages import is_decoded, with_disposition
from plumbline.sources.sinks import read_append_only_table
from plumbline.storage import join_path, read_metadata, write_note
from plumbline.streaming.queries import append_to, run_queries

_PARTITION_COLUMNS = ["disposition", "provider", "landed_day"]
_INGESTED = "taken"


def landing_folder_load(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    landing_dir: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    forget_after: timedelta | None = None,
) -> DataFrame:
    """Ingest new raw listing files from a landing folder as typed envelopes, skipping non-production uploads.

    Appends to ``records``, partitioned by provider and landing day, both parsed from the file path. Envelopes go
    to ``disposition=decoded``, unreadable files to ``quarantined``, and one manifest row per file to ``taken``.
    The next call resumes an interrupted load with the same load number. Returns one row per ingested file,
    with its load number and a summary of its contents.

    New files are detected by path, regardless of landing day or timestamp, so the stream keeps all seen paths in
    memory. Files more than ``forget_after`` older than the newest file are evicted and ignored from then on.
    """
    run = Run(spark, data_dir, options, "landing_folder_load")
    load_no = (read_metadata(spark, run.path("loads")) or {"finished": 0})[
        "finished"
    ] + 1
    landed_files = stream_landing_folder(
        spark, landing_dir, RAW_LISTING_FOLDERS, files_per_batch, forget_after
    )
    files = run.chosen(landed_files).filter(is_production_upload())
    parsed_records = parse_envelope_records(files, run.table("providers"))
    envelopes = with_disposition(parsed_records, ["provider", "flow", *ENVELOPE_FIELDS])
    manifest = files.select(
        "file_path", "provider", "size_bytes", lit(_INGESTED).alias("disposition")
    )
    records = union_feeds([envelopes, manifest]).withColumns(
        {"landed_day": parse_day_from_path(), "load_no": lit(load_no)}
    )

    writer = append_to(
        records.hint("rebalance", *_PARTITION_COLUMNS),
        run.path("records"),
        *_PARTITION_COLUMNS,
    )
    run_queries(run, {"records": writer}, every, landing_dir=join_path(landing_dir))
    write_note(spark, run.path("loads"), {"finished": load_no})
    return _summarize_files(
        read_append_only_table(spark, run.path("records"), records.schema)
    )


def _summarize_files(records: DataFrame) -> DataFrame:
    return records.groupBy("file_path", "provider", "landed_day", "load_no").agg(
        F.max("size_bytes").alias("size_bytes"),
        (count("reject_reason") == 0).alias("readable"),
        count_if(is_decoded()).alias("records"),
        count_distinct(blank_to_null("listing_id")).alias("listings"),
        F.max("mls_update_date").alias("last_change"),
    )


def landing_folder_pack(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    landing_dir: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    forget_after: timedelta | None = None,
) -> DataFrame:
    """Ingest new JSON, XML and CSV files from a landing folder into the table that the other jobs read.

    Appends to ``landed_files.parquet``, partitioned by channel, entity and format so that each decoder scans only its
    own partitions. Returns the number of ingested files per partition. File discovery works as in
    :func:`landing_folder_load`.
    """
    run = Run(spark, data_dir, options, "landing_folder_pack")
    path = run.path("landed_files.parquet")
    partition_columns = ["channel", "entity", "file_format"]
    files = run.chosen(
        stream_landing_folder(spark, landing_dir, "*", files_per_batch, forget_after)
    ).drop("size_bytes")
    run_queries(
        run,
        {"files": append_to(files, path, *partition_columns)},
        every,
        landing_dir=join_path(landing_dir),
    )
    return distinct_rows(
        read_append_only_table(spark, path, files.schema), partition_columns, "files"
    )
