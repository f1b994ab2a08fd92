"""Shared job infrastructure: options, output folder management and pass/fail verdicts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from plumbline.functions.logic import is_null_or_not_in, is_true
from plumbline.functions.times import as_utc, in_window, format_iso_timestamp
from plumbline.operators.summaries import TOTAL
from plumbline.operators.tally import ObservedCounts
from plumbline.sources.pages import is_decoded, is_rejected, with_disposition
from plumbline.sources.record_store import RecordStore, decoder
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.sinks import read_folders, read_current_version, write_table
from plumbline.sources.tables import (
    Source,
    filter_by_providers,
    read_table,
    stream_table,
)
from plumbline.storage import (
    ScratchSpace,
    list_current_versions,
    exists,
    unique_scratch_path,
    join_path,
    read_metadata,
    write_note,
)

log = logging.getLogger("plumbline")

_VERDICT_DIR = "verdict"
_RECORD_STORE_JOB = "landing_incremental_load"


@dataclass(frozen=True)
class Options:
    """Settings common to all jobs.

    Attributes:
        as_of: Reference timestamp for all time windows. Jobs never read the system clock, so runs
            are reproducible. The fixed default is meant for examples; scheduled runs pass their
            own value, and the CLI passes the current time.
        providers: Provider codes to process; empty means all.
        output_dir: Each job writes its tables under ``<output_dir>/<job>/``, where a rerun
            supersedes them and a stream resumes. If unset, every run gets a new folder under
            ``spark.checkpoint.dir``.
        record_store: Output folder of ``landing_incremental_load``; defaults to the one under ``output_dir``.
            Jobs read the records stored there and parse only the files that have not been ingested yet.
        clock_skew: Maximum time by which a record's modification timestamp may exceed its file's landing time.
            If set, checks of recent changes skip files that landed too early to contain any.
        tables: Source overrides, by table name, for inputs outside the data folder: another Parquet path, or a
            DataFrame backed by, for example, a catalog table, a database or a message stream.
    """

    as_of: datetime = datetime(2024, 1, 31, tzinfo=UTC)
    providers: Sequence[str] = ()
    output_dir: str | None = None
    record_store: str | None = None
    clock_skew: timedelta | None = None
    tables: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.providers, str):
            raise TypeError(
                "providers must be a list of provider codes, not one string"
            )
        if unknown_tables := set(self.tables) - set(SCHEMAS):
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")


DEFAULT_OPTIONS = Options()


class Run:
    """Context for one job execution. Reads the input tables and manages the job's output folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options: Options, job: str
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.job = job
        self.as_of = as_utc(options.as_of)
        self._tables: dict[str, DataFrame] = {}
        self.quarantine: DataFrame | None = None
        self._screened: ObservedCounts | None = None

    @cached_property
    def folder(self) -> str:
        """The job's output folder."""
        if self.options.output_dir is None:
            return unique_scratch_path(self.spark, self.job)
        return join_path(self.options.output_dir, self.job)

    @property
    def write_tasks(self) -> int:
        """How many tasks to share a write with many partition folders among."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def path(self, *parts: str) -> str:
        """Build a path inside the job's output folder."""
        return join_path(self.folder, *parts)

    def table(self, name: str, all_providers: bool = False) -> DataFrame:
        """Read an input table, filtered to the selected providers unless ``all_providers`` is set."""
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self.data_dir, name, self.options.tables.get(name)
            )
        return self._tables[name] if all_providers else self.chosen(self._tables[name])

    @property
    def store_folder(self) -> str | None:
        """The record store's folder, or None if none is configured."""
        options = self.options
        return options.record_store or (
            options.output_dir and join_path(options.output_dir, _RECORD_STORE_JOB)
        )

    def record_store(self, folder: str) -> RecordStore:
        """Return the record store in ``folder``, which need not exist yet."""
        load_providers = partial(self.table, "providers", all_providers=True)
        return RecordStore(
            self.spark,
            join_path(folder, "store"),
            load_providers,
            self.options.providers,
        )

    @cached_property
    def store(self) -> RecordStore | None:
        """The record store as of this run's first access, or None if no load has created it."""
        store_exists = self.store_folder and exists(self.spark, self.store_folder)
        return self.record_store(self.store_folder) if store_exists else None

    def records(
        self,
        entity: str,
        gated: bool = False,
        window: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Return an entity's landed records, including rejected ones, using the record store where possible.

        A ``window`` lets the store skip records modified on other days, as well as old rejections.
        """
        files = self.table("landed_files")
        decode = decoder(entity, lambda: self.table("providers"), gated)
        if window and self.options.clock_skew is not None:
            files = files.filter(
                in_window(
                    "landed_at", window[0] - self.options.clock_skew, closed="left"
                )
            )
        return (
            self.store.records(entity, files, decode, window)
            if self.store
            else decode(files)
        )

    def roster(self) -> DataFrame:
        """Return the codes of the selected providers in the catalog, including those that sent no data."""
        return self.table("providers").select("provider")

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected providers."""
        return filter_by_providers(df, self.options.providers)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream, filtered to the selected providers."""
        stream_df = stream_table(
            self.spark,
            self.data_dir,
            name,
            self.options.tables.get(name),
            files_per_batch,
        )
        return self.chosen(stream_df)

    def pin_settings(self, folder: str, **extra_settings: str | None) -> None:
        """Save the settings of a resumable job in ``folder``; raise ``ValueError`` if they differ on resume."""
        path = join_path(folder, "settings")
        settings = dict(
            extra_settings,
            data_dir=join_path(self.data_dir),
            providers=sorted(self.options.providers),
        )
        saved_settings = read_metadata(self.spark, path)
        if saved_settings is None:
            write_note(self.spark, path, settings)
        elif saved_settings != settings:
            raise ValueError(
                f"{folder} was started with other settings: {saved_settings}"
            )

    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write an output table and read it back to avoid recomputation."""
        folder = write_table(df, self.path(name), by)
        return read_folders(self.spark, folder, [folder], df.schema, by)

    def replace_chosen(
        self, path: str, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite only the selected providers' rows in the table at ``path`` and return their new rows."""
        if self.options.providers:
            existing_df = read_current_version(self.spark, path, df.schema, by)
            df = df.unionByName(
                existing_df.filter(
                    is_null_or_not_in("provider", *self.options.providers)
                )
            )
        folder = write_table(df, path, by)
        return self.chosen(read_folders(self.spark, folder, [folder], df.schema, by))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result outside the output folder so that several outputs can reuse it."""
        return ScratchSpace(self.spark, self.job).materialize(df)

    def screen(
        self,
        decoded_df: DataFrame,
        columns: Sequence[str],
        keep: Column | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a decoder's output and return ``columns`` of the valid records that match ``keep``.

        These records go to the ``disposition=decoded`` partition of the ``records`` table. Unreadable files and
        rejected rows go to ``disposition=quarantined`` with their reject reason, and are exposed as ``quarantine``.
        """
        filtered_df = (
            decoded_df if keep is None else decoded_df.filter(keep | is_rejected())
        )
        self._screened = ObservedCounts(
            with_disposition(filtered_df, [*columns, *by]), quarantined=is_rejected()
        )
        stored_df = self.write("records", self._screened.frame, ["disposition", *by])
        self.quarantine = stored_df.filter(~is_decoded())
        return stored_df.filter(is_decoded()).select(*columns)

    @property
    def quarantined(self) -> int:
        """The number of files and rows quarantined by :meth:`screen`, as observed during the write."""
        return self._screened.counts["quarantined"] if self._screened else 0

    def record_verdict(self, passed: bool, **metrics: Any) -> bool:
        """Log the run's verdict and write it to ``verdict``.

        A failed check is a normal result and does not raise an exception; the CLI reports it through its
        exit code.
        """
        verdict = {
            "job": self.job,
            "as_of": format_iso_timestamp(self.as_of),
            "passed": passed,
        } | metrics
        write_note(self.spark, self.path(_VERDICT_DIR), verdict)
        log.log(logging.INFO if passed else logging.WARNING, "verdict: %s", verdict)
        return passed

    def conclude(self, stored_df: DataFrame, passed: Column, **metrics: Column) -> bool:
        """Record the run's verdict from aggregates over a stored table; a null ``passed`` counts as a failure."""
        aggregates = {"passed": is_true(passed)} | metrics
        row = stored_df.agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        ).first()
        return self.record_verdict(**row.asDict())

    def report(
        self,
        findings: DataFrame,
        checked: ObservedCounts | DataFrame,
        failing: Column | None = None,
        by: Sequence[str] = ("provider",),
    ) -> DataFrame:
        """Write ``findings`` and fail the run if any of them matches ``failing`` (by default, all do).

        The run also fails if no rows were checked, since an empty source produces no findings either. ``checked``
        is either the observed counts of the input DataFrame, or a stored table whose row count is in its file
        metadata. The verdict's counts of findings, checked rows and quarantined rows thus need no second scan.
        """
        observed_findings = ObservedCounts(
            findings, failing=lit(True if failing is None else failing)
        )
        stored_df = self.write("findings", observed_findings.frame, by)
        n_checked = (
            checked.counts["rows"]
            if isinstance(checked, ObservedCounts)
            else checked.count()
        )
        passed = observed_findings.counts["failing"] == 0 and n_checked > 0
        self.record_verdict(
            passed,
            findings=observed_findings.counts["rows"],
            checked=n_checked,
            quarantined=self.quarantined,
        )
        return stored_df

    def summarize(
        self,
        summary: DataFrame,
        checked_col: str,
        pass_condition: Column | str = "passed",
    ) -> DataFrame:
        """Write ``summary``; the run passes if it is non-empty and every row satisfies ``pass_condition``.

        The verdict includes the sum of ``checked_col``, excluding any ``ALL`` row, and the quarantine count.
        """
        stored_df = self.write("summary", summary)
        is_detail_row = (
            col("provider") != TOTAL if "provider" in stored_df.columns else lit(True)
        )
        total_checked = coalesce(F.sum(when(is_detail_row, col(checked_col))), lit(0))
        self.conclude(
            stored_df,
            bool_and(pass_condition),
            checked=total_checked,
            quarantined=lit(self.quarantined),
        )
        return stored_df


def output_folder(spark: SparkSession, output_dir: str, job: str, name: str) -> str:
    """Return the folder that contains the current version of a job's output table."""
    path = join_path(output_dir, job, name)
    folders = list_current_versions(spark, path)
    if not folders:
        raise FileNotFoundError(f"{path} has no finished version")
    return folders[0]


def read_verdict(
    spark: SparkSession, output_dir: str, job: str
) -> dict[str, Any] | None:
    """Return the latest verdict recorded by ``job`` under ``output_dir``, or None if there is none."""
    return read_metadata(spark, join_path(output_dir, job, _VERDICT_DIR))
