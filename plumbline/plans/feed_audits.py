"""Provider feed jobs: completeness checks, scope filtering, rule audits, merging and backfill."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    trunc,
)

from plumbline.functions.logic import all_matching_labels, first_matching_label
from plumbline.functions.text import blank_to_null
from plumbline.functions.times import as_utc, in_window, to_utc_date
from plumbline.listings.feeds import (
    AUDIT_RULES,
    audit_feed_rules,
    is_off_market,
    classify_feed_scope,
    check_pull_completeness,
)
from plumbline.listings.keys import LISTING_KEY, has_listing_key
from plumbline.operators.intervals import slice_start, with_month_slices
from plumbline.operators.sets import keys_except, merge_by_precedence
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.buckets import BucketedTable
from plumbline.sources.feeds import (
    ARRIVAL_ORDER,
    HISTORY_FIELDS,
    LISTING_FIELDS,
    filter_feed_files,
    is_income,
    listing_records,
    count_records_per_page,
)
from plumbline.sources.record_store import NewFiles
from plumbline.sources.sinks import partition_path, read_folders, write_table
from plumbline.storage import folder_number, join_path, read_metadata, write_note

# Default backfill date range.
BACKFILL_START = datetime(2023, 2, 15, tzinfo=UTC)
BACKFILL_END = datetime(2024, 1, 23, tzinfo=UTC)

_FEED_KEYS = ["provider", "feed_class"]
_SLICE_KEYS = [*_FEED_KEYS, "month"]
_HISTORY_SCHEMA = """
    version string, provider string, feed_class string, month date, file_path string, record_no int,
    listing_id string, county string, address_number string, city string, status string,
    updated_at timestamp, price double, origin string
"""


def feed_pull_completeness(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check that each paginated pull delivered its declared record count.

    Writes all results to ``pulls``. Failed and incomplete pulls, which must be refetched, are also
    written to ``findings`` and fail the run.
    """
    run = Run(spark, data_dir, options, "feed_pull_completeness")
    pulls = run.write(
        "pulls",
        check_pull_completeness(count_records_per_page(run.table("landed_files"))),
    )
    run.report(pulls.filter(col("outcome").isin("failed", "short")), pulls, by=())
    return pulls


def feed_scope_filter(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Apply each provider's feed scope and the common record filter, and count the records each drops.

    Writes ``records`` partitioned by outcome; the records to load are under ``outcome=kept``.
    """
    run = Run(spark, data_dir, options, "feed_scope_filter")
    classified = classify_feed_scope(run.records("property"), run.table("providers"))
    columns = [
        *_FEED_KEYS,
        *LISTING_FIELDS,
        "photo_count",
        "property_type",
        "origin",
        "outcome",
    ]
    return (
        run.screen(classified, columns, keep=has_listing_key(), by=["outcome"])
        .groupBy("provider", "outcome")
        .agg(
            count("*").alias("records"), count_distinct("listing_id").alias("listings")
        )
    )


def feed_rule_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Flag history records with an invalid county, origin or price.

    Writes the audited ``records``, and the ids of violating records to ``findings`` by rule. Fails on
    any violation.
    """
    run = Run(spark, data_dir, options, "feed_rule_audit")
    audited = audit_feed_rules(run.records("history"), run.table("providers"))
    id_columns = ["file_path", "record_no", *LISTING_KEY]
    records = run.screen(audited, [*id_columns, *AUDIT_RULES, "off_market", "is_valid"])
    violations = explode(all_matching_labels({rule: col(rule) for rule in AUDIT_RULES}))
    run.report(
        records.select(*id_columns, violations.alias("rule")), records, by=["rule"]
    )
    return records


def feed_precedence_merge(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    buckets: int = 32,
) -> DataFrame:
    """Merge the residential and income feeds into one record per listing.

    Within a feed, the last record to arrive is kept. An income record fully replaces a residential one,
    regardless of timestamps. ``replaced`` counts a listing's superseded records.

    Records from files not processed by a previous run are upserted into the ``merged`` table. The table is
    bucketed by listing key, and each run rewrites only the affected buckets. The number of ``buckets`` is fixed
    by the first run; aim for a few hundred megabytes per bucket.
    """
    run = Run(spark, data_dir, options, "feed_precedence_merge")
    state = read_metadata(spark, run.path("state")) or {
        "buckets": buckets,
        "versions": {},
        "applied_files": [],
    }
    manifest_paths = [
        partition_path(run.path("applied_files"), version=version)
        for version in state["applied_files"]
    ]
    applied_files = (
        read_folders(
            spark, run.path("applied_files"), manifest_paths, "file_path string"
        )
        if manifest_paths
        else None
    )
    new_files = NewFiles(
        filter_feed_files(run.table("landed_files"), "property"), applied_files
    )

    value_columns = ["feed_class", "status", "price", "living_area", "modified_at"]
    parsed = listing_records(new_files.files).withColumn("records", lit(1).cast("long"))
    schema = parsed.select(
        *LISTING_KEY, *value_columns, *ARRIVAL_ORDER, "records"
    ).schema
    table = BucketedTable(
        spark,
        run.path("merged"),
        schema,
        LISTING_KEY,
        state["buckets"],
        state["versions"],
    )
    if not new_files.listed.isEmpty():
        table = table.upsert(
            run.screen(parsed, schema.names, keep=has_listing_key()),
            _deduplicate_preferring_income,
        )
        # One metadata write commits both the bucket versions and the file manifest, so no file is applied twice.
        state["applied_files"].append(
            folder_number(write_table(new_files.listed, run.path("applied_files")))
        )
        write_note(spark, run.path("state"), state | {"versions": table.versions})
    return run.chosen(table.read()).select(
        *LISTING_KEY, *value_columns, (col("records") - 1).alias("replaced")
    )


def _deduplicate_preferring_income(records: DataFrame) -> DataFrame:
    flagged = records.withColumn("income", is_income())
    return merge_by_precedence([flagged], LISTING_KEY, ["income", *ARRIVAL_ORDER]).drop(
        "income"
    )


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill the feed history for ``[start, end)`` and return counts per calendar-month slice.

    Writes ``history`` partitioned by provider, feed class and month. A rerun replaces only its own date
    range and providers, and retains records from files absent from its input; :func:`read_history`
    combines the loads. Every feed gets a row for every slice, so months with no data have zero counts.
    """
    run = Run(spark, data_dir, options, "monthly_backfill")
    files = filter_feed_files(run.table("landed_files"), "history")
    slices = with_month_slices(
        files.select(*_FEED_KEYS).dropna().distinct(), start, end
    )
    records = run.screen(
        run.records("history"),
        ["file_path", "record_no", *_FEED_KEYS, *HISTORY_FIELDS],
        keep=in_window("updated_at", start, end, "left"),
    )
    if _loads(spark, run.folder):
        existing = run.chosen(read_history(spark, run.folder)).filter(
            in_window("updated_at", start, end, "left")
        )
        records = records.unionByName(
            keys_except(existing, records, ["file_path"]).drop("month")
        )
    _write_history(run, records, start, end)
    counts = records.groupBy(
        *_FEED_KEYS, slice_start("updated_at", start, end).alias("slice_start")
    ).agg(
        count("*").alias("records"),
        count_distinct(blank_to_null("listing_id")).alias("listings"),
        count_if(~is_off_market()).alias("on_market"),
        count_if(is_off_market()).alias("off_market"),
    )
    return slices.join(counts, [*_FEED_KEYS, "slice_start"], "left").fillna(0)


def _write_history(
    run: Run, records: DataFrame, start: datetime, end: datetime
) -> None:
    """Write a load's records, then prepend the load to the ``loads`` metadata."""
    with_month = records.withColumn("month", trunc(to_utc_date("updated_at"), "month"))
    repartitioned = with_month.repartitionByRange(
        run.write_tasks, *_SLICE_KEYS, "file_path"
    )
    load = {
        "version": folder_number(
            write_table(repartitioned, run.path("history"), _SLICE_KEYS)
        ),
        "start": as_utc(start).isoformat(),
        "end": as_utc(end).isoformat(),
        "providers": list(run.options.providers),
    }
    write_note(
        run.spark, run.path("loads"), {"loads": [load, *_loads(run.spark, run.folder)]}
    )


def _loads(spark: SparkSession, backfill_folder: str) -> list[dict[str, Any]]:
    metadata = read_metadata(spark, join_path(backfill_folder, "loads"))
    return metadata["loads"] if metadata else []


def read_history(spark: SparkSession, backfill_folder: str) -> DataFrame:
    """Read the records written by :func:`monthly_backfill`, each from the latest load that covers it."""
    path = join_path(backfill_folder, "history")
    filters_by_version = {}
    for load in _loads(spark, backfill_folder):
        start = datetime.fromisoformat(load["start"])
        end = datetime.fromisoformat(load["end"])
        provider_filter = (
            col("provider").isin(load["providers"]) if load["providers"] else lit(True)
        )
        filters_by_version[str(load["version"])] = (
            in_window("updated_at", start, end, "left") & provider_filter
        )
    if not filters_by_version:
        raise FileNotFoundError(f"{backfill_folder} holds no finished load")
    version_paths = [
        partition_path(path, version=version) for version in filters_by_version
    ]
    history = read_folders(spark, path, version_paths, _HISTORY_SCHEMA, _SLICE_KEYS)
    return history.filter(
        col("version") == first_matching_label(filters_by_version)
    ).drop("version")
