"""Completeness checks that reconcile provider feeds with the warehouse.

Each job writes the feed records it checked to ``records``, quarantining unreadable pages and rejected
rows with a reason. Pages already loaded into the record store are not parsed again, and checks on
recent changes read only the store's most recent days.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from plumbline.functions.logic import all_of, first_matching_label, is_true, percent
from plumbline.functions.text import blank_to_null
from plumbline.functions.times import in_window
from plumbline.listings.backlog import find_backlog_periods
from plumbline.listings.contacts import filter_contacts, find_orphan_keys
from plumbline.listings.feeds import (
    GRACE_PERIOD,
    LOOKBACK_WINDOW,
    changed_between,
    is_comparable,
)
from plumbline.listings.keys import LISTING_KEY, has_listing_key, filter_keyed_rows
from plumbline.listings.warehouse import (
    count_events,
    count_photos,
    get_latest_facts,
    explain_missing,
    get_facts_with_exclusions,
    filter_publishable,
)
from plumbline.operators.joins import KeySet
from plumbline.operators.ranking import latest_per_key
from plumbline.operators.reconcile import align_by_key, reconcile_rows
from plumbline.operators.sets import keys_except, tagged_union, union_feeds
from plumbline.operators.summaries import (
    count_where,
    reindex_counts,
    rollup_findings,
    aggregate_grouping_sets,
)
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.feeds import (
    AGENT_FIELDS,
    ARRIVAL_ORDER,
    filter_feed_files,
    count_records_per_page,
)
from plumbline.sources.record_store import ENVELOPE

# Counts that fail a provider when nonzero, followed by all counts the gate reports.
_GATE_FAILURE_COLUMNS = ("missing", "no_photos", "orphan_agents", "unread_pages")
_GATE_COUNT_COLUMNS = (
    "source_count",
    "missing",
    "no_photos",
    "orphan_agents",
    "event_listings",
    "events_missing",
    "events_surplus",
    "unread_pages",
)

_HISTORY_DAYS = 7


def _window(
    run: Run, lookback: timedelta, grace: timedelta
) -> tuple[datetime, datetime]:
    return run.as_of - lookback, run.as_of - grace


def _recent_records(
    run: Run, window: tuple[datetime, datetime], *columns: str
) -> DataFrame:
    return run.screen(
        run.records("property", window=window),
        [*LISTING_KEY, *columns],
        keep=changed_between(*window),
    )


def _prefilter_facts(
    run: Run, listings: DataFrame, changed_after: datetime | None = None
) -> DataFrame:
    """Return a superset of the fact rows that match ``listings`` or were modified after ``changed_after``.

    Nearly all other rows are filtered out during the scan, before the latest row per key is selected.
    """
    flagged = KeySet(listings.select(*LISTING_KEY).distinct()).flag(
        filter_keyed_rows(run.table("fact_listings"), "mlsid"), "wanted"
    )
    is_recent = (
        in_window("modificationtimestamp", changed_after)
        if changed_after
        else lit(False)
    )
    return flagged.filter(col("wanted") | is_recent).drop("wanted")


def _reconcile_recent(
    run: Run, changed: DataFrame, window: tuple[datetime, datetime]
) -> DataFrame:
    """Classify listings changed in the feed or warehouse as matched, missing or surplus, with ``reasons``.

    The feed is joined to each listing's current facts, not just the recent publishable ones, so a
    single join identifies both the missing listings and the reasons they are missing.
    """
    is_published = col("publishable") & in_window("modificationtimestamp", *window)
    facts = get_facts_with_exclusions(
        _prefilter_facts(run, changed, window[0]), run.table("places")
    ).select(
        *LISTING_KEY, "listingkeynumeric", "hold_backs", is_published.alias("published")
    )
    in_feed = col("outcome") != "surplus"
    in_warehouse = is_true("published")
    outcome = first_matching_label(
        {"missing": ~in_warehouse, "surplus": ~in_feed}, "matched"
    )
    return (
        align_by_key(changed, facts, LISTING_KEY)
        .filter(in_feed | in_warehouse)
        .select(
            *LISTING_KEY,
            "listingkeynumeric",
            outcome.alias("outcome"),
            explain_missing().alias("reasons"),
        )
    )


def recent_feed_gate(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Run all recent-feed checks and return a pass/fail result per provider and for ``ALL``.

    A provider passes if it changed listings in the window, has sent open houses at any time, and has no
    missing listings, listings without photos, agent keys without an active agent, or unread pages. An unread
    page is an unreadable one that landed within ``lookback`` and was never refetched. Open house mismatches
    are counted but do not fail the gate. Writes violations to ``findings`` and the result to ``summary``.
    """
    run = Run(spark, data_dir, options, "recent_feed_gate")
    window = _window(run, lookback, grace)
    outcome = col("outcome")
    is_listing = col("entity") == "property"
    feeds = {
        "property": run.records("property", window=window),
        "open_house": run.records("open_house"),
    }
    records = run.screen(
        tagged_union(feeds, "entity"),
        [*LISTING_KEY, "agent_key", "landed_at", "entity"],
        keep=(is_listing & changed_between(*window))
        | (~is_listing & has_listing_key()),
    )
    recent = records.filter(is_listing)
    event_listings = records.filter(~is_listing).select(*LISTING_KEY).distinct()
    reconciled = _reconcile_recent(run, recent.select(*LISTING_KEY).distinct(), window)
    listings = run.materialize(reconciled.filter(outcome != "surplus"))
    missing = listings.filter(outcome == "missing").select(
        *LISTING_KEY, array_join("reasons", ",").alias("reasons")
    )
    failures = {
        "missing": missing,
        "no_photos": count_photos(listings, run.table("dim_photos"), "n")
        .filter(col("n") == 0)
        .drop("n"),
        "orphan_agents": find_orphan_keys(recent, run.table("contacts")).select(
            "provider", "agent_key"
        ),
        "unread_pages": _find_unreadable_pages(
            run, run.quarantine.filter(is_listing), window[0]
        ),
    }
    event_mismatches = _reconcile_open_houses(run, event_listings).select(
        *LISTING_KEY, concat(lit("events_"), outcome).alias("outcome")
    )
    findings = run.write(
        "findings",
        union_feeds([tagged_union(failures, "outcome"), event_mismatches]),
        by=["provider"],
    )

    sources = tagged_union(
        {"source_count": listings, "event_listings": event_listings}, "outcome"
    )
    outcomes = union_feeds(df.select("provider", outcome) for df in (findings, sources))
    counts = count_where(
        outcomes, ["provider"], {name: outcome == name for name in _GATE_COUNT_COLUMNS}
    )
    has_feed_data = (col("source_count") > 0) & (col("event_listings") > 0)
    passed = has_feed_data & all_of(col(name) == 0 for name in _GATE_FAILURE_COLUMNS)
    aggregations = {name: F.sum(name) for name in _GATE_COUNT_COLUMNS} | {
        "passed": bool_and(passed)
    }
    summary = aggregate_grouping_sets(
        reindex_counts(run.roster(), counts, "provider"),
        [["provider"], []],
        aggregations,
    )
    return run.summarize(summary, "source_count")


def _find_unreadable_pages(
    run: Run, quarantined: DataFrame, since: datetime
) -> DataFrame:
    """Return recently landed unreadable files that have no readable copy with the same pull ID and page number.

    Files already loaded are looked up in the record store, since they may no longer be in the landing table.
    """
    landed = filter_feed_files(run.table("landed_files", all_providers=True))
    page_key = ["pull_id", "page_no"]
    files = landed.select(
        "file_path", *page_key, lit(None).cast("boolean").alias("readable")
    )
    if run.store:
        files = files.union(
            run.store.files().filter(col("entity") != ENVELOPE).select(*files.columns)
        )

    def lookup_files(keys: DataFrame) -> DataFrame:
        return (
            KeySet(keys)
            .rows_of(files)
            .groupBy("file_path", *page_key)
            .agg(F.max("readable").alias("readable"))
        )

    recent_failures = quarantined.filter(
        col("record_no").isNull() & in_window("landed_at", since, run.as_of, "left")
    )
    unreadable = run.materialize(
        recent_failures.join(
            lookup_files(recent_failures.select("file_path")), "file_path", "left"
        )
    )
    copies = run.materialize(
        keys_except(
            lookup_files(unreadable.select(*page_key).distinct()),
            recent_failures,
            ["file_path"],
        )
    )
    unchecked_copies = KeySet(
        copies.filter(col("readable").isNull()).select("file_path")
    ).wide_rows_of(landed)
    checked_copies = count_records_per_page(unchecked_copies).select(
        *page_key, col("page_fault").isNull().alias("readable")
    )
    readable_pages = (
        union_feeds([copies, checked_copies])
        .groupBy(*page_key)
        .agg(bool_or("readable").alias("read"))
        .filter("read")
    )
    return keys_except(unreadable, readable_pages, page_key).select(
        "provider", "file_path", col("reject_reason").alias("reasons")
    )


def recent_feed_vs_warehouse(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Find listings that recently changed only in the feeds or only in the warehouse.

    The window runs from ``lookback`` to ``grace`` before the as-of time. Each missing listing
    includes all of its warehouse exclusion reasons. Writes ``findings`` partitioned by provider and
    fails if any listing is missing or no listing changed in the feeds.
    """
    run = Run(spark, data_dir, options, "recent_feed_vs_warehouse")
    window = _window(run, lookback, grace)
    is_missing = col("outcome") == "missing"
    reconciled = _reconcile_recent(run, _recent_records(run, window).distinct(), window)
    observed = ObservedCounts(reconciled, only=col("outcome") != "surplus")
    findings = observed.frame.filter(col("outcome") != "matched").select(
        *LISTING_KEY,
        "outcome",
        when(is_missing, array_join("reasons", ",")).alias("reasons"),
    )
    return run.report(findings, observed, failing=is_missing)


def recent_feed_report(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Summarize recently changed feed listings by warehouse outcome.

    Each listing is counted as aligned or under the first reason it is missing, per provider and for ``ALL``.
    Writes ``report`` and fails if there are no listings or any listing is not aligned.
    """
    run = Run(spark, data_dir, options, "recent_feed_report")
    window = _window(run, lookback, grace)
    outcome = col("outcome")
    listing_outcomes = (
        _reconcile_recent(run, _recent_records(run, window).distinct(), window)
        .filter(outcome != "surplus")
        .withColumn(
            "outcome",
            when(outcome == "missing", col("reasons")[0]).otherwise("aligned"),
        )
    )
    share_pct = percent(
        "listings", F.sum("listings").over(Window.partitionBy("provider"))
    )
    counts = rollup_findings(listing_outcomes, ["outcome"], ["provider"], "listings")
    report = run.write(
        "report",
        counts.select("provider", "outcome", "listings", share_pct.alias("share_pct")),
    )
    run.conclude(report, bool_and(outcome == "aligned"))
    return report


def warehouse_backlog_history(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Find the periods during which the warehouse lagged behind each listing's feed changes.

    Simulates a daily run at 00:00 UTC from ``first_day`` to ``last_day`` (by default, the week ending on
    the as-of date), each using only the data that had arrived by then. Writes and returns ``spells``, with
    one row per listing and sequence of consecutive runs in which it was in the backlog.
    """
    run = Run(spark, data_dir, options, "warehouse_backlog_history")
    last_day = last_day or run.as_of.date()
    first_day = first_day or last_day - timedelta(days=_HISTORY_DAYS - 1)
    changes = run.screen(
        run.records("property"),
        [*LISTING_KEY, "landed_at", "modified_at"],
        keep=is_comparable(),
    )
    return run.write(
        "spells",
        find_backlog_periods(
            changes, run.table("fact_listings"), first_day, last_day, grace
        ),
    )


def _reconcile_open_houses(run: Run, feed_listings: DataFrame) -> DataFrame:
    """Return listings with open houses only in the feed or only in the warehouse, with the ``stored`` count."""
    published = filter_publishable(run.table("fact_listings"))
    warehouse_counts = count_events(
        published, run.table("open_houses"), "stored"
    ).filter(col("stored") > 0)
    return align_by_key(feed_listings, warehouse_counts, LISTING_KEY).filter(
        col("outcome") != "matched"
    )


def feed_open_houses_vs_warehouse(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find listings that have open houses only in the feeds or only in the warehouse.

    ``events`` is the open house count from whichever source has them. Writes ``findings`` and
    per-provider ``totals``, and fails on any finding.
    """
    run = Run(spark, data_dir, options, "feed_open_houses_vs_warehouse")
    feed_counts = ObservedCounts(
        run.screen(
            run.records("open_house"),
            [*LISTING_KEY, "event_key"],
            keep=has_listing_key(),
        )
        .groupBy(*LISTING_KEY)
        .agg(count_distinct(blank_to_null("event_key")).alias("announced"))
    )
    outcome = col("outcome")
    mismatches = _reconcile_open_houses(run, feed_counts.frame)
    findings = run.report(
        mismatches.select(
            *LISTING_KEY, outcome, coalesce("announced", "stored").alias("events")
        ),
        feed_counts,
    )
    conditions = {name: outcome == name for name in ("missing", "surplus")}
    run.write("totals", count_where(findings, ["provider"], conditions))
    return findings


def _with_warehouse_photos(run: Run, listings: DataFrame) -> DataFrame:
    facts = get_latest_facts(_prefilter_facts(run, listings))
    counts = count_photos(facts, run.table("dim_photos"), "warehouse_photos")
    return listings.join(counts, LISTING_KEY, "left").fillna({"warehouse_photos": 0})


def feed_photos_vs_warehouse(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Compare feed and warehouse photo counts for each recently changed listing.

    The feed count comes from the listing's latest record. ``no_photos`` flags listings with no photo
    rows in the warehouse; these are written to ``findings`` and fail the run.
    """
    run = Run(spark, data_dir, options, "feed_photos_vs_warehouse")
    order_by = ["modified_at", *ARRIVAL_ORDER]
    records = _recent_records(
        run, _window(run, lookback, grace), "photo_count", *order_by
    )
    listings = latest_per_key(records, LISTING_KEY, order_by).select(
        *LISTING_KEY, col("photo_count").cast("long").alias("feed_photos")
    )
    has_no_photos = col("warehouse_photos") == 0
    photo_counts = run.write(
        "listings",
        _with_warehouse_photos(run, listings).withColumn("no_photos", has_no_photos),
    )
    run.report(
        photo_counts.filter(has_no_photos)
        .withColumn("outcome", lit("no_photos"))
        .drop("no_photos"),
        photo_counts,
    )
    return photo_counts


def feed_media_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each listing's distinct photos in the media feed and compare with the warehouse.

    A negative ``difference`` means the warehouse has fewer photos than the feed.
    """
    run = Run(spark, data_dir, options, "feed_media_counts")
    listings = (
        run.screen(
            run.records("media"), [*LISTING_KEY, "media_key"], keep=has_listing_key()
        )
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("media_key").alias("feed_photos"),
        )
    )
    difference = col("warehouse_photos") - col("feed_photos")
    return _with_warehouse_photos(run, listings).withColumn("difference", difference)


def feed_orphan_agents(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    lookback: timedelta = LOOKBACK_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Find agent keys on recently changed listings that match no active agent in the warehouse.

    Writes the orphan keys to ``findings`` and fails if there are any.
    """
    run = Run(spark, data_dir, options, "feed_orphan_agents")
    records = _recent_records(run, _window(run, lookback, grace), "agent_key")
    outcome = when(col("known"), "inactive_agent").otherwise("unknown_agent")
    orphans = find_orphan_keys(records, run.table("contacts")).withColumn(
        "outcome", outcome
    )
    return run.report(orphans, records).drop("outcome")


def agent_roster_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile feed agents with active warehouse agents on five contact fields.

    An agent with a changed field appears as both missing and surplus. Writes ``findings`` partitioned by
    provider. Missing agents fail the run; surplus agents are only reported.
    """
    run = Run(spark, data_dir, options, "agent_roster_check")
    feed_agents = run.screen(run.records("agent"), ["provider", *AGENT_FIELDS])
    active_agents = filter_contacts(
        run.table("contacts"), "agent", active_only=True
    ).select("provider", *[blank_to_null(name).alias(name) for name in AGENT_FIELDS])
    findings = run.write(
        "findings", reconcile_rows(feed_agents, active_agents), by=["provider"]
    )
    run.conclude(
        findings, count_if(col("outcome") == "missing") == 0, findings=count("*")
    )
    return findings
