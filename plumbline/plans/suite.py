"""Entry point for running a suite of monitors and storing their findings and verdicts per run."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from plumbline.functions.times import format_iso_timestamp
from plumbline.plans import (
    feed_audits,
    feed_checks,
    formats,
    ingest,
    mirror_checks,
    portal_checks,
    prediction_checks,
    serving_checks,
    stage_checks,
    tracking_checks,
)
from plumbline.run import DEFAULT_OPTIONS, Options, Run, read_verdict
from plumbline.sources.sinks import partition_path, read_current_version, write_table
from plumbline.sources.tables import parquet_schema
from plumbline.storage import (
    list_current_versions,
    join_path,
    read_metadata,
    write_note,
)

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = """
    run_id string, monitor string, provider string, subject string, reason string, reasons string,
    field string, expected string, actual string, region string, details string
"""
VERDICTS_SCHEMA = """
    run_id string, monitor string, as_of timestamp, passed boolean, findings bigint, checked bigint,
    quarantined bigint
"""

_PARTITION_GLOBS = ["run_id=*", "monitor=*"]


@dataclass(frozen=True)
class Monitor:
    """A job that records a verdict, with a mapping from its ``findings`` columns to the common schema.

    The ``subject`` columns are coalesced in order. A job that checks only aggregates has no
    findings table and is stored with empty findings.
    """

    job: Callable[..., DataFrame]
    subject: Sequence[str] = ("listing_id",)
    reason: str = "outcome"
    expected: str = "expected"
    actual: str = "actual"

    def in_common_shape(self, findings: DataFrame) -> DataFrame:
        """Project the job's findings onto the common schema, with the full row as JSON in ``details``."""

        def string_or_null(name: str) -> Column:
            return (col(name) if name in findings.columns else lit(None)).cast("string")

        common_columns = {
            "provider": string_or_null("provider"),
            "subject": coalesce(*map(string_or_null, self.subject)),
            "reason": string_or_null(self.reason),
            "reasons": coalesce(
                string_or_null("reasons"), string_or_null("null_marks")
            ),
            "field": string_or_null("field"),
            "expected": string_or_null(self.expected),
            "actual": string_or_null(self.actual),
            "region": concat(
                string_or_null("region_type"), lit(":"), string_or_null("region_key")
            ),
            "details": to_json(struct("*")),
        }
        return findings.select(
            *[column.alias(name) for name, column in common_columns.items()]
        )


MONITORS = {
    monitor.job.__name__: monitor
    for monitor in (
        Monitor(ingest.quarantine_report, ["file_path"]),
        Monitor(feed_audits.feed_pull_completeness, ["pull_id"]),
        Monitor(feed_audits.feed_rule_audit, reason="rule"),
        Monitor(feed_checks.recent_feed_gate, ["listing_id", "agent_key", "file_path"]),
        Monitor(feed_checks.recent_feed_vs_warehouse),
        Monitor(
            feed_checks.feed_photos_vs_warehouse,
            expected="feed_photos",
            actual="warehouse_photos",
        ),
        Monitor(feed_checks.feed_orphan_agents, ["agent_key"]),
        Monitor(feed_checks.feed_open_houses_vs_warehouse),
        Monitor(feed_checks.agent_roster_check, ["full_name"]),
        Monitor(formats.schema_gate_validation, reason="keyword"),
        Monitor(serving_checks.serving_alignment_gate),
        Monitor(
            serving_checks.warehouse_vs_serving_listings,
            expected="warehouse_status",
            actual="serving_status",
        ),
        Monitor(serving_checks.serving_lead_trace, reason="reason"),
        Monitor(serving_checks.warehouse_vs_serving_photos),
        Monitor(serving_checks.warehouse_vs_serving_open_houses),
        Monitor(serving_checks.warehouse_vs_serving_contacts, reason="field"),
        Monitor(
            serving_checks.zip_coverage_check,
            ["zip_code"],
            expected="coverage_flag",
            actual="listing_flag",
        ),
        Monitor(portal_checks.portal_coverage_report),
        Monitor(portal_checks.portal_missing_trace, reason="reason"),
        Monitor(mirror_checks.mirror_vs_serving_verdict),
        Monitor(mirror_checks.remarks_funnel),
        Monitor(mirror_checks.open_house_schedule_check),
        Monitor(
            mirror_checks.mirror_photo_drift,
            expected="source_photos",
            actual="served_photos",
        ),
        Monitor(
            mirror_checks.photo_spot_check,
            expected="source_photos",
            actual="served_photos",
        ),
        Monitor(tracking_checks.mirror_vs_tracking_audit),
        Monitor(tracking_checks.tracking_gate),
        Monitor(tracking_checks.primary_flag_check),
        Monitor(tracking_checks.tracking_vs_stage_records),
        Monitor(tracking_checks.stage_order_audit),
        Monitor(stage_checks.mapped_stage_check, reason="field"),
        Monitor(stage_checks.normalized_stage_check, reason="field"),
        Monitor(stage_checks.app_stage_check, reason="field"),
        Monitor(stage_checks.stage_chain_check, reason="stage"),
        Monitor(stage_checks.photo_event_stage_check, reason="field"),
        Monitor(stage_checks.landed_prediction_check),
        Monitor(prediction_checks.prediction_coverage),
        Monitor(prediction_checks.prediction_value_check, ["prediction_id"], "fault"),
    )
}

# One monitor per system boundary, plus checks on each listing's photos, open houses and contacts.
DAILY_MONITORS = (
    "recent_feed_gate",
    "serving_alignment_gate",
    "warehouse_vs_serving_photos",
    "warehouse_vs_serving_open_houses",
    "warehouse_vs_serving_contacts",
    "portal_missing_trace",
    "mirror_vs_tracking_audit",
    "stage_chain_check",
    "prediction_value_check",
)


def monitor_suite_run(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    monitors: Sequence[str] = DAILY_MONITORS,
    run_id: str | None = None,
    parallel: int = 4,
    load_first: bool = True,
) -> DataFrame:
    """Run ``monitors`` (or ``all``), up to ``parallel`` at a time, and return one verdict per monitor.

    ``findings`` and ``verdicts`` each store all runs in a common schema, partitioned by run and monitor.
    Monitor-specific tables are written under ``details``. ``run_id`` defaults to the as-of time plus the providers.
    If an output directory or record store is configured, ``load_first`` incrementally loads the store so that the
    monitors do not need to parse files. The store supports a single writer, so disable this for concurrent suites.

    A monitor's verdict is written last and acts as its completion marker, so rerunning with the same
    run ID skips completed monitors. An exception in one monitor does not block the others; it is
    raised after they finish.
    """
    monitor_names = (
        list(MONITORS) if list(monitors) == ["all"] else list(dict.fromkeys(monitors))
    )
    if not monitor_names or not set(monitor_names) <= set(MONITORS):
        raise ValueError(f"monitors must be 'all' or among {', '.join(MONITORS)}")
    run = Run(spark, data_dir, options, "monitor_suite_run")
    run_id = run_id or "-".join(
        [f"{run.as_of:%Y%m%dT%H%M%SZ}", *sorted(options.providers)]
    )
    run.pin_settings(
        partition_path(run.path("details"), run_id=run_id),
        as_of=format_iso_timestamp(run.as_of),
    )

    verdict_paths = {name: _verdict_path(run, run_id, name) for name in monitor_names}
    pending = [
        name
        for name, path in verdict_paths.items()
        if read_metadata(spark, path) is None
    ]
    log.info(
        "run %s: %d of %d monitors to do", run_id, len(pending), len(monitor_names)
    )
    if pending and load_first and run.store_folder:
        ingest.landing_incremental_load(spark, data_dir, options)
    with ThreadPoolExecutor(parallel) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_run_monitor), run, run_id, name
            )
            for name in pending
        ]
    if errors := [future.exception() for future in futures if future.exception()]:
        raise ExceptionGroup(f"monitors of run {run_id} crashed", errors)

    verdicts_df = read_suite_verdicts(spark, run.folder).filter(
        (col("run_id") == run_id) & col("monitor").isin(monitor_names)
    )
    run.conclude(
        verdicts_df, bool_and("passed"), failed_monitors=count_if(~col("passed"))
    )
    return verdicts_df


def read_suite_verdicts(spark: SparkSession, suite_folder: str) -> DataFrame:
    """Read the verdicts for all runs from the suite's output directory."""
    path = join_path(suite_folder, "verdicts")
    verdicts_df = spark.read.option("basePath", path).json(
        list_current_versions(spark, join_path(path, *_PARTITION_GLOBS)),
        VERDICTS_SCHEMA,
    )
    return verdicts_df.select(
        "run_id", "monitor", "as_of", "passed", "findings", "checked", "quarantined"
    )


def read_suite_findings(spark: SparkSession, suite_folder: str) -> DataFrame:
    """Read the findings for all runs from the suite's output directory."""
    return read_current_version(
        spark,
        join_path(suite_folder, "findings"),
        FINDINGS_SCHEMA,
        parts=_PARTITION_GLOBS,
    )


def _verdict_path(run: Run, run_id: str, name: str) -> str:
    return partition_path(run.path("verdicts"), run_id=run_id, monitor=name)


def _run_monitor(run: Run, run_id: str, name: str) -> None:
    spark, monitor = run.spark, MONITORS[name]
    details_dir = partition_path(run.path("details"), run_id=run_id)
    spark.sparkContext.setJobDescription(f"{name} ({run_id})")
    monitor.job(
        spark,
        run.data_dir,
        replace(run.options, output_dir=details_dir, record_store=run.store_folder),
    )

    findings_df = monitor.in_common_shape(
        _read_job_findings(spark, join_path(details_dir, name, "findings"))
    )
    write_table(
        findings_df, partition_path(run.path("findings"), run_id=run_id, monitor=name)
    )
    verdict = read_verdict(spark, details_dir, name) | {"findings": findings_df.count()}
    write_note(spark, _verdict_path(run, run_id, name), verdict)


def _read_job_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a job's findings, keeping ``provider`` a string even if its values look numeric."""
    version_dirs = list_current_versions(spark, path)
    stored_schema = version_dirs and parquet_schema(spark, version_dirs[0])
    schema = StructType(
        [field for field in stored_schema or () if field.name != "provider"]
    ).add("provider", "string")
    return read_current_version(spark, path, schema, by=["provider"])
