"""Close each provider's day of feed changes once, and record late arrivals as corrections.

A *change* is a listing and a modification time in the feeds. It belongs to that time's UTC day, and is on
time if a file containing it landed before the day's *cutoff*: the end of the day plus a grace period.

The stream uses file landing time as its event time, which drives the watermark. Each on-time change is held
in the state store, in a session window that ends at its cutoff. When the watermark passes the cutoff, Spark
emits all of that day's changes in one batch and evicts them, so state is kept only for open days.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    make_interval,
    session_window,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from plumbline.functions.times import date_to_epoch_millis, to_utc_date
from plumbline.listings.feeds import GRACE_PERIOD
from plumbline.listings.keys import LISTING_KEY, has_listing_key
from plumbline.operators.sets import tagged_union, union_feeds
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.batches import BatchTable
from plumbline.sources.day_log import DayPartitionedLog, distinct_days
from plumbline.sources.feeds import listing_records
from plumbline.sources.pages import REJECTION_COLUMNS, is_rejected
from plumbline.sources.sinks import partition_path
from plumbline.storage import (
    create_file,
    exists,
    make_folder,
    read_metadata,
    write_note,
)
from plumbline.streaming.queries import run_queries

_CHANGE_KEY = [*LISTING_KEY, "changed_at"]
_CHANGES_SCHEMA = (
    "provider string, listing_id string, changed_at timestamp, landed_at timestamp"
)
_REJECTED_SCHEMA = (
    "file_path string, record_no int, reject_reason string, rejected_text string"
)
_EVENTS_SCHEMA = f"kind string, {_CHANGES_SCHEMA}, rejected struct<{_REJECTED_SCHEMA}>"
_COUNTS_SCHEMA = "provider string, closed_changes bigint, closed_listings bigint"

_MICROSECOND = timedelta(microseconds=1)

# A sentinel in epoch seconds that is later than any cutoff, since feeds use four-digit years.
_MAX_EPOCH_SECONDS = 260_000_000_000


def _with_change_day(changes: DataFrame) -> DataFrame:
    return changes.withColumn("day", to_utc_date("changed_at"))


class DailyClose:
    """Converts landed files to events and writes each micro-batch to the job's tables.

    Writes are idempotent: each table either has a folder per batch or inserts only new rows, so replays are safe.
    """

    def __init__(self, run: Run, grace: timedelta, disorder: timedelta) -> None:
        self._run = run
        self._grace = grace
        self._disorder = disorder
        self._events = BatchTable(run.spark, run.path("events"), _EVENTS_SCHEMA)
        self._waiting = BatchTable(run.spark, run.path("waiting"), _CHANGES_SCHEMA)
        self._quarantine = BatchTable(
            run.spark, run.path("quarantine"), f"provider string, {_REJECTED_SCHEMA}"
        )
        self._closed_changes = DayPartitionedLog(
            run.spark, run.path("closed_changes"), _CHANGES_SCHEMA, _CHANGE_KEY
        )
        self._closed_days = DayPartitionedLog(
            run.spark, run.path("closed_days"), _COUNTS_SCHEMA, ["provider", "day"]
        )
        self._corrections = DayPartitionedLog(
            run.spark, run.path("corrections"), _CHANGES_SCHEMA, _CHANGE_KEY
        )

    def events(self, files: DataFrame, end_markers: DataFrame) -> DataFrame:
        """Build one stream of new rows (``arrived``), finalized changes (``closing``) and heartbeats (``tick``).

        Spark drops rows with expired windows from an aggregation, so a second branch passes all rows through. Both
        branches read the same columns from one reused shuffle, so each file is parsed once. Heartbeats, rejected rows
        and late changes have a non-positive session gap, and are therefore assigned no window.
        """
        changed_at = when(~is_rejected() & has_listing_key(), col("modified_at")).alias(
            "changed_at"
        )
        rejected = when(
            is_rejected(), struct("file_path", "record_no", *REJECTION_COLUMNS)
        ).alias("rejected")
        arrivals = (
            listing_records(files)
            .select(*LISTING_KEY, changed_at, "landed_at", rejected)
            .filter(col("changed_at").isNotNull() | col("rejected").isNotNull())
            .repartition(self._run.write_tasks)
        )
        final_heartbeat = end_markers.select(
            timestamp_seconds(lit(_MAX_EPOCH_SECONDS)).alias("landed_at")
        )
        heartbeats = files.select("landed_at").unionByName(final_heartbeat)
        gap_micros = coalesce(self._cut_off() - unix_micros("landed_at"), lit(0))
        cutoff_window = session_window(
            "landed_at", make_interval(secs=gap_micros.cast("decimal(20,0)") / 10**6)
        )
        finalized_changes = (
            union_feeds([arrivals, heartbeats])
            .withWatermark(
                "landed_at", f"{self._disorder // _MICROSECOND} microseconds"
            )
            .groupBy(*_CHANGE_KEY, "rejected", cutoff_window)
            .agg(F.min("landed_at").alias("landed_at"))
            .drop("session_window")
        )
        return tagged_union(
            {"arrived": arrivals, "closing": finalized_changes, "tick": heartbeats},
            "kind",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Close the days finalized in a batch of :meth:`events`, then record late changes to closed days."""
        events = self._events.write(batch_df, batch_id)
        kind = col("kind")
        prev_progress = (
            read_metadata(self._run.spark, self._progress(batch_id - 1))
            if batch_id
            else {"clock": 0, "waiting": 0}
        )
        is_closed = self._cut_off() <= max(
            prev_progress["clock"] - self._disorder // _MICROSECOND, 0
        )
        is_late = (kind == "arrived") & (
            is_closed | (self._cut_off() <= unix_micros("landed_at"))
        )
        if prev_progress["waiting"]:
            events = union_feeds(
                [
                    events,
                    self._waiting.read([batch_id - 1]).withColumn(
                        "kind", lit("arrived")
                    ),
                ]
            )
        filters = {
            "rejected": col("rejected").isNotNull(),
            "closing": kind == "closing",
            "due": is_late & is_closed,
            "waiting": is_late & ~is_closed,
        }
        max_event_time = greatest(
            F.max(unix_micros("landed_at")), lit(prev_progress["clock"])
        ).alias("clock")
        stats = events.agg(
            max_event_time,
            *[count_if(condition).alias(name) for name, condition in filters.items()],
        ).first()

        if stats["rejected"]:
            self._quarantine.write(
                events.filter(filters["rejected"]).select("provider", "rejected.*"),
                batch_id,
            )
        if stats["closing"]:
            self._close(_with_change_day(events.filter(filters["closing"])))
        if stats["due"]:
            self._correct(_with_change_day(events.filter(filters["due"])))
        if stats["waiting"]:
            # The watermark advances only between batches. Defer these until their day closes; they may be duplicates.
            self._waiting.write(
                events.filter(filters["waiting"]).select(*_CHANGE_KEY, "landed_at"),
                batch_id,
            )
        write_note(
            self._run.spark,
            self._progress(batch_id),
            {name: stats[name] for name in ("clock", "waiting")},
        )

    def totals(self) -> DataFrame:
        """Return the finalized counts and the number of corrections for each provider and closed day."""
        late_counts = (
            self._corrections.read()
            .groupBy("provider", "day")
            .agg(count("*").alias("late_changes"))
        )
        daily_totals = self._closed_days.read().join(
            late_counts, ["provider", "day"], "full"
        )
        return daily_totals.fillna(0).withColumnRenamed("day", "change_day")

    def _cut_off(self) -> Column:
        return (
            date_to_epoch_millis(to_utc_date("changed_at")) * 1000
            + (timedelta(days=1) + self._grace) // _MICROSECOND
        )

    def _progress(self, batch_id: int) -> str:
        return partition_path(self._run.path("progress"), batch_id=batch_id)

    def _close(self, changes: DataFrame) -> None:
        days = distinct_days(changes)
        self._closed_changes.add(changes, days)
        counts = changes.groupBy("provider", "day").agg(
            count("*").alias("closed_changes"),
            count_distinct("listing_id").alias("closed_listings"),
        )
        self._closed_days.add(counts, days)

    def _correct(self, late_arrivals: DataFrame) -> None:
        days = distinct_days(late_arrivals)
        changes = late_arrivals.groupBy(*_CHANGE_KEY, "day").agg(
            F.min("landed_at").alias("landed_at")
        )
        self._corrections.add(self._closed_changes.lacking(changes, days), days)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    grace: timedelta = GRACE_PERIOD,
    disorder: timedelta = timedelta(0),
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    input_ends: bool = False,
) -> DataFrame:
    """Close each provider's day of feed changes once, and count late arrivals as corrections.

    A day closes once a file lands at least ``grace`` after its end. Its changes are then written to
    ``closed_changes`` and its counts to ``closed_days``, and both are final. Late changes are deduplicated and
    written to ``corrections``. Unreadable pages and rejected rows go to ``quarantine``.

    Files should be read in landing order. If they can be out of order, set ``disorder`` (the watermark delay) to the
    maximum lateness. Days close that much later, and files beyond the delay count as corrections. ``input_ends``
    signals the end of input and permanently closes all days. Returns the counts for the closed days.
    """
    if (
        (grace % timedelta(seconds=1))
        or (disorder % timedelta(seconds=1))
        or (every and input_ends)
    ):
        raise ValueError(
            "grace and disorder must be whole seconds, and the input of a continuous run cannot end"
        )
    run = Run(spark, data_dir, options, "stream_daily_close")
    daily_close = DailyClose(run, grace, disorder)
    end_marker_path = run.path("end", "ended.txt")
    make_folder(spark, run.path("end"))
    events = daily_close.events(
        run.stream("landed_files", files_per_batch),
        spark.readStream.text(run.path("end")),
    )

    def run_stream() -> None:
        writer = events.writeStream.foreachBatch(daily_close.apply)
        run_queries(
            run, {"close": writer}, every, grace=str(grace), disorder=str(disorder)
        )

    run_stream()
    if input_ends and not exists(spark, end_marker_path):
        create_file(spark, end_marker_path, b"ended\n")
        run_stream()
    return daily_close.totals()
