"""Normalize the mirror's free-text open-house schedules and reconcile them with the served schedules."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    transform,
    unix_millis,
    unix_seconds,
    upper,
    when,
)

from plumbline.functions.clock import (
    minute_of_day,
    parse_time_of_day,
    parse_local_timestamp,
    time_label,
)
from plumbline.functions.logic import ColumnOrName, first_matching_label
from plumbline.functions.text import non_empty, null_to_blank
from plumbline.functions.times import as_utc, epoch_millis_to_date
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.serving import get_latest_documents, has_open_houses
from plumbline.operators.joins import lookup, lookup_by_keys
from plumbline.operators.ranking import latest_per_key
from plumbline.operators.reconcile import reconcile_multisets
from plumbline.operators.sets import distinct_rows, flag_keys
from plumbline.sources.feeds import ARRIVAL_ORDER

EVENT_TIME_COLUMNS = ["fromdate", "todate", "fromtime", "totime"]

_EVENT_JOIN_KEY = ["provider", "mlnumber"]

# An open house stays listed while its end time is after midnight this many days ago.
EVENT_RETENTION = timedelta(days=2)

# The application converts timestamps to local dates at this fixed offset, ignoring daylight saving time.
SERVED_UTC_OFFSET = timedelta(hours=-8)


def get_mirror_events(open_houses: DataFrame) -> DataFrame:
    """Return the mirror's open-house rows."""
    return open_houses.filter(col("store") == "mirror")


def normalize_event_times(events: DataFrame) -> DataFrame:
    """Add local ``starts_at`` and ``ends_at``, ``event_day`` and ``time_label`` to mirror events.

    Providers use 00:00 for a missing time. The label uses the time columns if both specify a
    time, falls back to the date columns if both of those do, and is null otherwise.
    """

    def build_time_range(start: Column, end: Column) -> Column:
        return when(
            (start > 0) & (end > 0), struct(start.alias("start"), end.alias("end"))
        )

    minute_range = coalesce(
        build_time_range(col("_from"), col("_to")),
        build_time_range(minute_of_day("starts_at"), minute_of_day("ends_at")),
    )
    return (
        events.withColumns(
            {
                "starts_at": parse_local_timestamp("fromdate"),
                "ends_at": parse_local_timestamp("todate"),
                "_from": parse_time_of_day("fromtime"),
                "_to": parse_time_of_day("totime"),
            }
        )
        .withColumns(
            {"event_day": col("starts_at").cast("date"), "_minutes": minute_range}
        )
        .withColumn("time_label", time_label("_minutes.start", "_minutes.end"))
        .drop("_from", "_to", "_minutes")
    )


def get_upcoming_events(open_houses: DataFrame, as_of: datetime) -> DataFrame:
    """Return the mirror's open-house rows that are still listed at ``as_of``."""
    cutoff = lit((as_utc(as_of) - EVENT_RETENTION).date()).cast("timestamp_ntz")
    return get_mirror_events(open_houses).filter(
        parse_local_timestamp("todate") > cutoff
    )


def get_event_listing_keys(listings: DataFrame) -> DataFrame:
    """Return mirror listing keys with the ``mlnumber`` used to join events, which may not be unique."""
    return listings.select(*LISTING_KEY, col("display_mlsnumber").alias("mlnumber"))


def collect_events(events: DataFrame, listing_keys: DataFrame) -> DataFrame:
    """Collect distinct ``events``, sorted by start time, for each row of :func:`get_event_listing_keys`.

    Events that differ only in price or status are duplicates. Duplicate and unmatched events are dropped
    first, so each array contains only output events and is built once per provider and ``mlnumber``.
    """
    starts_at = parse_local_timestamp("fromdate")
    sortable_event = struct(
        starts_at.isNull().alias("unreadable"),
        starts_at.alias("starts_at"),
        struct(*EVENT_TIME_COLUMNS).alias("event"),
    )
    matched_events = lookup_by_keys(
        distinct_rows(events, [*_EVENT_JOIN_KEY, *EVENT_TIME_COLUMNS]),
        listing_keys.select(*_EVENT_JOIN_KEY).distinct(),
    )
    schedules = matched_events.groupBy(*_EVENT_JOIN_KEY).agg(
        count("*").cast("int").alias("event_count"),
        (F.sum("copies") - count("*")).alias("repeats"),
        sort_array(collect_list(sortable_event))["event"].alias("events"),
    )
    return lookup(
        listing_keys, schedules, _EVENT_JOIN_KEY, "inner", spread_by=LISTING_KEY
    ).drop("mlnumber")


def explode_served_events(documents: DataFrame) -> DataFrame:
    """Return one row per open house on a served listing, with ``event_day`` and ``time_label``."""
    return (
        get_latest_documents(documents, has_open_houses())
        .select(*LISTING_KEY, inline("open_house"))
        .withColumn("event_day", epoch_millis_to_date("start_ms", SERVED_UTC_OFFSET))
    )


def build_feed_schedules(records: DataFrame) -> DataFrame:
    """Build each listing's ``open_house`` schedule from feed records, matching :func:`format_served_schedule`.

    The latest record per event key is used, and is dropped if its start or end time is missing.
    Listings with no remaining events get an empty schedule.
    """

    def to_local_minute(column_name: str) -> Column:
        minutes = floor(
            unix_seconds(column_name) / 60
        ) + SERVED_UTC_OFFSET // timedelta(minutes=1)
        return pmod(minutes, 24 * 60)

    label = time_label(to_local_minute("starts_at"), to_local_minute("ends_at"))
    event = when(
        non_empty("event_key"),
        concat(unix_millis("starts_at").cast("string"), lit(" "), label),
    )
    latest = latest_per_key(records, [*LISTING_KEY, "event_key"], ARRIVAL_ORDER)
    return latest.groupBy(*LISTING_KEY).agg(
        _format_schedule(collect_list(event)).alias("open_house")
    )


def format_served_schedule(events: ColumnOrName) -> Column:
    """Format a document's open houses as a sorted, comma-separated string of start times and uppercase labels."""

    def format_event(event: Column) -> Column:
        parts = (event["start_ms"].cast("string"), upper(event["time_label"]))
        return concat_ws(" ", *map(null_to_blank, parts))

    return null_to_blank(_format_schedule(transform(events, format_event)))


def _format_schedule(events: Column) -> Column:
    return array_join(sort_array(events), ",")


def reconcile_event_schedules(
    listing_keys: DataFrame,
    events: DataFrame,
    served: DataFrame,
    masked_keys: DataFrame,
) -> DataFrame:
    """Compare each listing's distinct mirror events with its served events by day and case-insensitive label.

    ``outcome`` is the first that applies: masked (a source listing in ``masked_keys``), missing (the target
    has fewer events), surplus, faulty (a source event has no day or label), wrong, match.
    """
    source = normalize_event_times(
        events.select(
            *_EVENT_JOIN_KEY, *EVENT_TIME_COLUMNS, "listprice", "status"
        ).distinct()
    )
    normalized_dfs = [
        df.withColumn("time_label", lower("time_label")) for df in (source, served)
    ]
    compared = reconcile_multisets(
        listing_keys,
        *normalized_dfs,
        LISTING_KEY,
        _EVENT_JOIN_KEY,
        ["event_day", "time_label"],
    )
    source_count = col("source_rows")
    target_count = col("target_rows")
    outcome = first_matching_label(
        {
            "masked": col("masked") & (source_count > 0),
            "missing": target_count < source_count,
            "surplus": target_count > source_count,
            "faulty": col("incomplete"),
            "wrong": ~col("same"),
        },
        "match",
    )
    return flag_keys(compared, masked_keys, LISTING_KEY, "masked").select(
        *LISTING_KEY,
        source_count.alias("source_events"),
        target_count.alias("target_events"),
        outcome.alias("outcome"),
    )
