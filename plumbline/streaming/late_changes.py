"""Alerts on feed changes that do not reach the warehouse within a grace period.

A *change* is a listing and a modification time in the feeds. A *load* is a fact row. A load *covers*
a change if it contains that change or a later one and was written between the change and its
deadline.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from plumbline.functions.times import to_utc_date
from plumbline.listings.feeds import GRACE_PERIOD, is_comparable
from plumbline.listings.keys import LISTING_KEY, has_listing_key
from plumbline.operators.intervals import uncovered_points
from plumbline.operators.sets import keys_except, union_feeds
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.batches import BatchTable
from plumbline.sources.day_log import DayPartitionedLog, distinct_days
from plumbline.sources.feeds import listing_records
from plumbline.sources.pages import filter_accepted
from plumbline.streaming.queries import run_queries

_CHANGE_KEY = [*LISTING_KEY, "changed_at"]

# Feed timestamps have second precision. A change is modeled as a point in epoch seconds, and a load as
# the interval of change times that it covers.
_POINT_KEY = [*LISTING_KEY, "at"]
_POINTS_SCHEMA = "provider string, listing_id string, at bigint"
_EVENTS_SCHEMA = f"{_POINTS_SCHEMA}, low bigint, high bigint, clock bigint"

_INTERVALS_SCHEMA = "provider string, listing_id string, low bigint, high bigint"
_ALERTS_SCHEMA = (
    "provider string, listing_id string, changed_at timestamp, deadline timestamp"
)


def _day_from_epoch(seconds: str) -> Column:
    return to_utc_date(timestamp_seconds(seconds)).alias("day")


def _explode_interval_days() -> Column:
    return explode(sequence(_day_from_epoch("low"), _day_from_epoch("high"))).alias(
        "day"
    )


def extract_feed_changes(files: DataFrame) -> DataFrame:
    """Return the listing key and ``changed_at`` of every comparable, dated feed record, including duplicates."""
    return (
        filter_accepted(listing_records(files))
        .filter(is_comparable() & col("modified_at").isNotNull())
        .select(*LISTING_KEY, col("modified_at").alias("changed_at"))
    )


def _ceil_epoch_seconds(time: str) -> Column:
    return ceil(unix_micros(time) / 1_000_000)


class ChangeLedger:
    """Tracks changes that no load has covered yet, and alerts once on each overdue change.

    ``clock`` is the maximum event time: the latest time at which a file landed or a fact row was written. It
    keeps advancing when the warehouse is slow or has stopped, and is persisted with every batch.

    Either input may arrive arbitrarily late, so nothing can be evicted and a state store would grow
    without bound. Instead, ``loads``, ``alerts`` and ``withdrawn`` are stored as Parquet partitioned by day.
    Each batch lists and reads only the partitions needed for its own rows and for pending changes. A change
    is removed from ``open_changes`` in the batch after its alert.
    """

    def __init__(self, run: Run, grace: timedelta) -> None:
        self._run = run
        self._grace = grace // timedelta(seconds=1)
        self._events = BatchTable(run.spark, run.path("events"), _EVENTS_SCHEMA)
        self._open = BatchTable(run.spark, run.path("open_changes"), _POINTS_SCHEMA)
        self._clocks = BatchTable(run.spark, run.path("clock"), "clock bigint")
        self._loads = DayPartitionedLog(run.spark, run.path("loads"), _INTERVALS_SCHEMA)
        self._alerts = DayPartitionedLog(
            run.spark, run.path("alerts"), _ALERTS_SCHEMA, _CHANGE_KEY
        )
        self._withdrawn = DayPartitionedLog(
            run.spark, run.path("withdrawn"), _ALERTS_SCHEMA, _CHANGE_KEY
        )
        self._last_batch = self._clocks.finished()[-1:]

    def events(self, files: DataFrame, facts: DataFrame) -> DataFrame:
        """Union both inputs into one stream of points, intervals and event times. Overdue loads have no interval."""
        loaded_at = col("dw_update_time")
        modified_at = col("modificationtimestamp")
        event_time = _ceil_epoch_seconds("dw_update_time")
        low = event_time - self._grace
        high = unix_seconds(least(modified_at, loaded_at))
        has_interval = has_listing_key() & modified_at.isNotNull() & (low <= high)
        loads = facts.withColumnRenamed("mlsid", "listing_id").select(
            *LISTING_KEY,
            when(has_interval, low).alias("low"),
            high.alias("high"),
            event_time.alias("clock"),
        )
        points = extract_feed_changes(files).select(
            *LISTING_KEY, unix_seconds("changed_at").alias("at")
        )
        return union_feeds(
            [
                points,
                loads,
                files.select(_ceil_epoch_seconds("landed_at").alias("clock")),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of :meth:`events` and withdraw the alerts that its loads cover."""
        events = self._events.write(batch_df, batch_id)
        points = events.dropna(subset="at")
        intervals = events.dropna(subset="low")
        candidate_points = points
        candidate_intervals = intervals
        event_times = events.select("clock")
        if batch_id > 0:
            self._file_loads_of(batch_id - 1)
            self._withdraw_alerts_met_by(intervals)
            candidate_points = self._not_alerted(
                union_feeds([points, self._open.read([batch_id - 1])])
            )
            candidate_intervals = union_feeds(
                [
                    intervals,
                    self._loads.read(
                        distinct_days(points.select(_day_from_epoch("at")))
                    ),
                ]
            )
            event_times = union_feeds([event_times, self._clocks.read([batch_id - 1])])
        self._open.write(self._unmet(candidate_points, candidate_intervals), batch_id)
        self._clocks.write(event_times.agg(F.max("clock").alias("clock")), batch_id)
        self._last_batch = [batch_id]

    def alert_overdue(self) -> None:
        """Alert on pending changes whose deadline is earlier than the maximum event time."""
        max_event_time = (
            self._clocks.read(self._last_batch).agg(F.max("clock")).first()[0]
        )
        self._log(
            self._alerts,
            self._open.read(self._last_batch).filter(
                col("at") + self._grace < lit(max_event_time)
            ),
        )

    def close(self) -> None:
        """Alert on all pending changes at the end of input, since no more loads will arrive."""
        self._log(self._alerts, self._open.read(self._last_batch))

    def standing_alerts(self) -> DataFrame:
        """Return the active alerts: those not withdrawn by a late-arriving load."""
        return (
            self._alerts.read()
            .drop("day")
            .join(self._withdrawn.read(), _CHANGE_KEY, "left_anti")
        )

    def _unmet(self, points: DataFrame, intervals: DataFrame) -> DataFrame:
        return uncovered_points(points, intervals, LISTING_KEY, max(self._grace, 1))

    def _file_loads_of(self, batch_id: int) -> None:
        """Append a batch's intervals to each day partition they overlap. Replays may add harmless duplicates."""
        self._loads.append(
            self._events.read([batch_id]).select(
                *LISTING_KEY, "low", "high", _explode_interval_days()
            )
        )

    def _withdraw_alerts_met_by(self, intervals: DataFrame) -> None:
        alerted = self._alerted(intervals.select(_explode_interval_days()))
        if not alerted.isEmpty():
            self._log(
                self._withdrawn,
                keys_except(alerted, self._unmet(alerted, intervals), _POINT_KEY),
            )

    def _alerted(self, days: DataFrame) -> DataFrame:
        return self._alerts.read(distinct_days(days)).select(
            *LISTING_KEY, unix_seconds("changed_at").alias("at")
        )

    def _not_alerted(self, points: DataFrame) -> DataFrame:
        return keys_except(
            points.select(*_POINT_KEY).distinct(),
            self._alerted(points.select(_day_from_epoch("at"))),
            _POINT_KEY,
        )

    def _log(self, log: DayPartitionedLog, points: DataFrame) -> None:
        changed_at, deadline = (
            timestamp_seconds(col("at") + offset) for offset in (0, self._grace)
        )
        log.add(
            points.select(
                *LISTING_KEY,
                changed_at.alias("changed_at"),
                deadline.alias("deadline"),
                _day_from_epoch("at"),
            )
        )


def stream_missing_after_grace(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    hold_alerts: bool = False,
    input_ends: bool = True,
) -> DataFrame:
    """Alert on feed changes that no load covers within ``grace``, and return the active alerts.

    A change is appended to ``alerts`` once, when a file lands or a fact row is written after its
    deadline. If a late-arriving load then covers it, it is appended to ``withdrawn``.

    Alerts are raised after every batch. An out-of-order backlog can cause false positives, so set ``hold_alerts``
    and omit ``every`` to defer alerts until it has been fully read. With ``input_ends``, a run without ``every``
    finishes by alerting on all pending changes; disable it for a run that will be resumed.
    """
    run = Run(spark, data_dir, options, "stream_missing_after_grace")
    tracker = ChangeLedger(run, grace)
    events = tracker.events(
        *(
            run.stream(name, files_per_batch)
            for name in ("landed_files", "fact_listings")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tracker.apply(batch_df, batch_id)
        if every is not None or not hold_alerts:
            tracker.alert_overdue()

    run_queries(
        run,
        {"ledger": events.writeStream.foreachBatch(process_batch)},
        every,
        grace=str(grace),
    )
    if every is None and input_ends:
        tracker.close()
    elif every is None:
        tracker.alert_overdue()
    return tracker.standing_alerts()
