"""Jobs that ingest landed files and exports into typed tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from plumbline.functions.text import blank_to_null
from plumbline.functions.times import from_epoch_seconds, in_window, to_utc_date
from plumbline.listings.regions import REGION_KEY
from plumbline.listings.serving import flatten_documents
from plumbline.operators.ranking import number_rows
from plumbline.operators.sets import union_feeds
from plumbline.operators.summaries import reindex_counts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.envelopes import (
    ENVELOPE_FIELDS,
    parse_envelope_records,
    count_envelopes_per_file,
    filter_raw_files,
    filter_production_raw_files,
)
from plumbline.sources.feeds import (
    LISTING_FIELDS,
    explode_header_fields,
    parse_json_listings,
    count_records_per_page,
    parse_xml_listings,
)
from plumbline.sources.pages import is_decoded, with_disposition
from plumbline.sources.portal import (
    PORTAL_FIELDS,
    parse_portal_records,
    count_portal_records_per_file,
)
from plumbline.sources.record_store import FILE_STATS_COLUMNS, FileLoads
from plumbline.sources.schemas import MIRROR_PROPERTIES
from plumbline.sources.tables import (
    filter_by_providers,
    scan_documents,
    scan_market_folders,
)

_RECORD_KEYS = ["file_path", "record_no"]


def json_page_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse JSON listing pages into one typed row per record, including duplicates and records without a key.

    Writes ``records`` partitioned by provider, quarantining error responses and malformed pages.
    """
    run = Run(spark, data_dir, options, "json_page_ingest")
    fields = ["listing_id", "status", "price", "living_area", "address", "modified_at"]
    columns = [
        *_RECORD_KEYS,
        "provider",
        "declared_total",
        *fields,
        "photo_count",
        "agent_key",
    ]
    return run.screen(
        parse_json_listings(run.table("landed_files")), columns, by=["provider"]
    )


def xml_position_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse residential and income XML listing rows by field position into one typed table.

    Writes ``records`` partitioned by provider, quarantining unreadable pages and rows with too few fields.
    """
    run = Run(spark, data_dir, options, "xml_position_ingest")
    records = (
        parse_xml_listings(run.table("landed_files"))
        .drop("photo_count")
        .withColumnRenamed("declared_photos", "photo_count")
    )
    fields = [
        "photo_count" if name == "declared_photos" else name for name in LISTING_FIELDS
    ]
    return run.screen(
        records, [*_RECORD_KEYS, "provider", "feed_class", *fields], by=["provider"]
    )


def xml_header_ingest(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    entities: Sequence[str] = ("open_house", "media", "history"),
) -> DataFrame:
    """Parse XML pages into one row per field using their headers, regardless of column order.

    Writes ``records`` partitioned by entity and provider, quarantining unreadable pages and rows with
    the wrong field count.
    """
    run = Run(spark, data_dir, options, "xml_header_ingest")
    fields = explode_header_fields(run.table("landed_files"), *entities)
    columns = [
        *_RECORD_KEYS,
        "field_no",
        "provider",
        "entity",
        "field_name",
        "field_value",
    ]
    return run.screen(fields, columns, by=["entity", "provider"])


def portal_csv_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the portal's CSV exports and flag out-of-scope rows.

    Writes ``records`` partitioned by region type, quarantining rows with the wrong field count.
    """
    run = Run(spark, data_dir, options, "portal_csv_ingest")
    records = parse_portal_records(run.table("landed_files", all_providers=True))
    return run.screen(
        records,
        [*_RECORD_KEYS, *REGION_KEY, *PORTAL_FIELDS, "outcome"],
        by=["region_type"],
    )


def landing_incremental_load(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Incrementally load new feed and raw files into the record store shared by the monitoring jobs.

    Run this first so those jobs parse only files that landed after the load. A load restricted by provider
    or ``landed_before`` preserves all other stored rows and leaves the remaining files for a later load.
    Unreadable files and rejected rows are quarantined. Returns one row per file in the store.

    If a provider's field names or validation rules have changed, the affected files are reprocessed. If any
    of them are no longer in the landing table, the load fails to avoid silently dropping their records.
    """
    run = Run(spark, data_dir, options, "landing_incremental_load")
    store = run.record_store(run.store_folder or run.folder)
    store.load(run.table("landed_files"), in_window("landed_at", end=landed_before))
    return run.chosen(store.files()).select("file_path", *FILE_STATS_COLUMNS)


def raw_envelope_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load raw envelopes from all providers into one typed table with standard field names.

    Appends to ``records``, partitioned by provider and landing day, quarantines unreadable files and
    returns all stored envelopes. Landed files are immutable, so reruns parse only new files and add no
    duplicates. Stored envelopes are not reprocessed, even if the field names change later.

    Each load writes its manifest to ``files``. Payloads are parsed during the scan and only typed rows are
    shuffled. Rebalancing splits high-volume days across tasks and avoids small files for low-volume days.
    """
    run = Run(spark, data_dir, options, "raw_envelope_ingest")
    loads = FileLoads(spark, run.folder)
    partition_by = ["disposition", "provider", "landed_day"]
    new_batch = loads.new_among(filter_raw_files(run.table("landed_files")))
    columns = [*_RECORD_KEYS, "provider", "landed_day", "flow", *ENVELOPE_FIELDS]
    records = with_disposition(
        parse_envelope_records(new_batch.files, run.table("providers")), columns
    )
    loads.add(
        records.hint("rebalance", *partition_by),
        partition_by,
        lambda _: new_batch.listed,
    )
    return run.chosen(
        loads.read("records", records.schema, partition_by)
        .filter(is_decoded())
        .select(*columns)
    )


def quarantine_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count unparseable landed files and rows per channel, entity and provider.

    Other checks quarantine this input and continue, so a provider format change shows up here
    first. Covers all feed pages, raw listing files and portal exports.

    Writes files that are unreadable or contain rejected rows to ``findings`` and fails if there are any.
    """
    run = Run(spark, data_dir, options, "quarantine_report")
    files = run.table("landed_files")
    source_columns = ["channel", "entity", "provider"]
    file_stats = union_feeds(
        [
            count_records_per_page(files),
            count_envelopes_per_file(files),
            count_portal_records_per_file(files),
        ]
    )
    file_stats = run.materialize(
        file_stats.select(
            "file_path", *source_columns, "page_fault", "received", "rejected"
        )
    )
    outcome = coalesce("page_fault", when(col("rejected") > 0, "rejected_rows")).alias(
        "outcome"
    )
    run.report(
        file_stats.select("file_path", *source_columns, outcome, "rejected").dropna(
            subset="outcome"
        ),
        file_stats,
        by=(),
    )
    return (
        file_stats.fillna({"provider": ""})
        .groupBy(*source_columns)
        .agg(
            count("*").alias("files"),
            count("page_fault").alias("unreadable_files"),
            F.sum("received").alias("records"),
            coalesce(F.sum("rejected"), lit(0)).alias("rejected_rows"),
        )
    )


def landing_file_selection(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank production raw files per provider and landing day, newest first, excluding test uploads."""
    run = Run(spark, data_dir, options, "landing_file_selection")
    files = filter_production_raw_files(run.table("landed_files")).select(
        "file_path",
        "provider",
        to_utc_date("landed_at").alias("landed_day"),
        "size_bytes",
        "landed_at",
    )
    order_by = [desc("landed_at"), asc("file_path")]
    return (
        number_rows(files, ["provider", "landed_day"], order_by, "file_rank")
        .withColumn("file_rank", col("file_rank").cast("int"))
        .drop("landed_at")
    )


def serving_export_flatten(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    json_export: str | None = None,
) -> DataFrame:
    """Flatten the serving store to one row per document and write it to ``documents``.

    ``json_export`` is the path to a JSON Lines dump of the collection to read instead of the table.
    """
    run = Run(spark, data_dir, options, "serving_export_flatten")
    if json_export is None:
        documents = run.table("serving_listings")
    else:
        documents = filter_by_providers(
            scan_documents(spark, json_export), options.providers
        )
    flattened = flatten_documents(documents).select(
        "document_id",
        "provider",
        "listing_id",
        "listing_status",
        "price",
        "address1",
        "zip_code",
        from_epoch_seconds("list_date").alias("listed_at"),
        from_epoch_seconds("updated_at").alias("changed_at"),
        "photo_count",
        "event_count",
        "agent.agent_name",
        "agent.office_name",
    )
    return run.write("documents", flattened)


def mirror_provider_load(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    markets_dir: str,
) -> DataFrame:
    """Load the per-provider tables ``<markets_dir>/<market_name>`` into one mirror table.

    Writes ``mirror`` partitioned by provider and returns its statistics for every provider in the catalog:
    row count, distinct listings, non-null lease flags and latest update time. Loading a subset of
    providers preserves the other providers' rows.
    """
    run = Run(spark, data_dir, options, "mirror_provider_load")
    catalog = run.table("providers").select("provider", "market_name")
    mirror_rows = scan_market_folders(catalog, markets_dir, MIRROR_PROPERTIES)
    provider_stats = (
        run.replace_chosen(run.path("mirror"), mirror_rows, by=["provider"])
        .groupBy("provider")
        .agg(
            count("*").alias("row_count"),
            count_distinct(blank_to_null("property_id")).alias("listings"),
            count("is_residential_lease").alias("lease_flags"),
            F.max("mls_update_date").alias("last_change"),
        )
    )
    return reindex_counts(catalog, provider_stats, "provider")
