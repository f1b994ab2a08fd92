"""Each day of feed changes is closed exactly once across batches, restarts and duplicates. Payloads are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline.catalog import load_sql_statements
from plumbline.functions.times import format_iso_timestamp
from plumbline.streaming.daily_close import DailyClose, stream_daily_close
from tests.helpers import assert_matches_sql, multiset, collect_rows, settings
from tests.world import AS_OF, NOON, feed_record, json_page, landed_file, minutes

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
CUT_OFF = AS_OF + minutes(10)
TODAY = date(2024, 1, 30)
TOMORROW = date(2024, 1, 31)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def change_record(listing_id, modified_at=NOON):
    return feed_record(
        listing_id,
        ModificationTimestamp=format_iso_timestamp(modified_at),
        StateOrProvince="NV",
    )


def read_state_keys(world):
    checkpoint = world.folder(stream_daily_close, "checkpoints") / "close"
    return collect_rows(
        world.spark.read.format("statestore").load(str(checkpoint)), "key.listing_id"
    )


def test_day_closes_at_cutoff_and_is_evicted_from_state(world):
    early = json_page(
        change_record("a"), change_record("ahead", NOON + DAY), landed_at=NOON - 3 * DAY
    )
    on_time = json_page(
        change_record("a"),
        change_record("a", NOON + minutes(1)),
        change_record("b"),
        change_record(""),
        landed_at=CUT_OFF - MICROSECOND,
    )
    world.add("landed_files", early, on_time, landed_file("{", file_path="cut"))
    assert collect_rows(world.run(stream_daily_close)) == multiset()
    assert read_state_keys(world) == multiset(("a",), ("a",), ("b",), ("ahead",))

    world.add(
        "landed_files",
        json_page(
            change_record("b"),
            change_record("late"),
            change_record("late"),
            landed_at=CUT_OFF,
        ),
    )
    assert collect_rows(world.run(stream_daily_close)) == multiset(
        ("oak", TODAY, 3, 2, 1)
    )
    assert read_state_keys(world) == multiset(("ahead",))

    redelivered = json_page(
        change_record("a"),
        change_record("late"),
        change_record("old", NOON - 9 * DAY),
        landed_at=NOON + DAY,
    )
    world.add(
        "landed_files",
        redelivered,
        json_page(change_record("out of order"), change_record("b"), landed_at=NOON),
    )
    assert collect_rows(world.run(stream_daily_close, input_ends=True)) == multiset(
        ("oak", TODAY - 9 * DAY, 0, 0, 1),
        ("oak", TODAY, 3, 2, 2),
        ("oak", TOMORROW, 1, 1, 0),
    )
    assert read_state_keys(world) == multiset()
    assert collect_rows(
        world.output(stream_daily_close, "corrections"), "listing_id", "landed_at"
    ) == multiset(("late", CUT_OFF), ("out of order", NOON), ("old", NOON + DAY))
    closed_df = world.output(stream_daily_close, "closed_changes/day=2024-01-30")
    assert collect_rows(closed_df, "listing_id", "landed_at") == multiset(
        ("a", NOON - 3 * DAY),
        ("a", CUT_OFF - MICROSECOND),
        ("b", CUT_OFF - MICROSECOND),
    )
    quarantine_df = world.output(stream_daily_close, "quarantine")
    assert collect_rows(quarantine_df, "file_path", "reject_reason") == multiset(
        ("cut", "malformed")
    )


def test_close_waits_for_out_of_order_files_within_allowed_lateness(world):
    world.add(
        "landed_files", json_page(change_record("1"), landed_at=CUT_OFF + minutes(30))
    )
    assert (
        collect_rows(world.run(stream_daily_close, disorder=minutes(60))) == multiset()
    )
    world.add(
        "landed_files",
        json_page(change_record("1")),
        json_page(entity="agent", landed_at=CUT_OFF + minutes(60)),
    )
    assert collect_rows(
        world.run(stream_daily_close, disorder=minutes(60))
    ) == multiset(("oak", TODAY, 1, 1, 0))


def test_result_is_unaffected_by_batching_and_crashes(world, samples, monkeypatch):
    failed_batch_ids = set()
    original_apply = DailyClose.apply

    def apply_then_fail_once(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        if batch_id in {1, 3} - failed_batch_ids:
            failed_batch_ids.add(batch_id)
            raise OSError("made-up outage")

    monkeypatch.setattr(DailyClose, "apply", apply_then_fail_once)
    files = (
        pq.read_table(samples / "sf0.01" / "landed_files.parquet")
        .sort_by("landed_at")
        .to_pylist()
    )
    feed_files = [
        file
        for file in files
        if (file["channel"], file["entity"]) == ("feed", "property")
    ]
    for chunk in (feed_files[:20], feed_files[20:-6], feed_files[-6:]):
        world.add("landed_files", *chunk)
        if len(failed_batch_ids) < 2:
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                world.run(stream_daily_close)
    closed_df = world.run(stream_daily_close, input_ends=True)
    assert_matches_sql(
        closed_df, samples / "sf0.01", load_sql_statements()["stream_daily_close"]
    )


def test_each_file_is_parsed_once(world, monkeypatch):
    plans, original_apply = [], DailyClose.apply

    def apply_and_capture_plan(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        [query] = world.spark.streams.active
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(DailyClose, "apply", apply_and_capture_plan)
    world.add("landed_files", json_page(change_record("1")))
    world.run(stream_daily_close)
    assert plans[0].count("from_xml(") == 1 and "ReusedExchange" in plans[0]
