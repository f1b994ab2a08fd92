"""Test streaming jobs with restarts, late data and duplicate rows. All payloads are synthetic."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline import storage
from plumbline.catalog import load_sql_statements
from plumbline.functions.times import format_iso_timestamp
from plumbline.sources import day_log
from plumbline.sources.tables import read_table
from plumbline.streaming.daily_counts import (
    stream_landing_validation,
    stream_prediction_faults,
)
from plumbline.streaming.late_changes import ChangeLedger, stream_missing_after_grace
from plumbline.streaming.mirror_upsert import stream_mirror_upsert
from tests.helpers import assert_matches_sql, multiset, collect_rows
from tests.world import (
    AS_OF,
    NOON,
    prediction_curve,
    envelope,
    fact,
    feed_record,
    json_page,
    landed_file,
    minutes,
    mirror_row,
    prediction,
    raw_file,
)

TODAY = NOON.date()
MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize(
    "job",
    [
        stream_landing_validation,
        stream_prediction_faults,
        stream_mirror_upsert,
        stream_missing_after_grace,
    ],
)
def test_results_are_independent_of_row_order_and_batch_boundaries(world, samples, job):
    rng = random.Random(4)
    for table in (
        "providers",
        "landed_files",
        "fact_listings",
        "mirror_properties",
        "offer_predictions",
    ):
        rows = pq.read_table(samples / "sf0.001" / f"{table}.parquet").to_pylist()
        rng.shuffle(rows)
        for part in range(3):
            world.add(table, *rows[part::3])
    assert_matches_sql(
        world.run(job, files_per_batch=1),
        samples / "sf0.001",
        load_sql_statements()[job.__name__],
    )


def test_landing_counts_resume_and_include_late_files(world):
    world.add_catalog()
    world.add(
        "landed_files",
        raw_file(envelope("1"), envelope("2", state="NV")),
        landed_file("[" * 3_000, "raw"),
    )
    assert collect_rows(world.run(stream_landing_validation)) == multiset(
        ("oak", TODAY, 1, 1, 0)
    )

    world.add("landed_files", raw_file(envelope("1", zip_code="")))
    world.add(
        "landed_files",
        raw_file(envelope("3"), provider=None, landed_at=NOON.replace(year=2016)),
    )
    for _ in range(2):
        counts_df = world.run(stream_landing_validation, files_per_batch=1)
        assert collect_rows(counts_df) == multiset(
            ("oak", TODAY, 1, 1, 1), ("", date(2016, 1, 30), 1, 0, 0)
        )
    quarantined_df = world.output(stream_landing_validation, "records").filter(
        "disposition = 'quarantined'"
    )
    assert collect_rows(
        quarantined_df, "reject_reason", "outcome", "broken_fields"
    ) == multiset(
        ("malformed", None, None),
        (None, "rejected_basic", "state"),
        (None, "rejected_mark", "zip_code"),
    )


def run_until(world, job, add_input, stop_condition):
    """Run a job continuously, call ``add_input``, and stop one query once ``stop_condition`` holds."""

    def wait_for(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(world.run, job, every=timedelta(milliseconds=200))
        try:
            wait_for(
                lambda: any(query.lastProgress for query in world.spark.streams.active)
            )
            add_input()
            wait_for(stop_condition)
        finally:
            for query in world.spark.streams.active[:1]:
                query.processAllAvailable()
                query.stop()
    assert not world.spark.streams.active
    return job_future.result()


def test_continuous_job_processes_new_files_until_stopped(world):
    def has_aggregated_rows():
        progress_updates = [
            progress
            for query in world.spark.streams.active
            for progress in query.recentProgress
        ]
        return any(
            progress.stateOperators and progress.numInputRows
            for progress in progress_updates
        )

    def add_input():
        world.add("landed_files", raw_file(envelope("1")))

    world.add_catalog()
    assert collect_rows(
        run_until(world, stream_landing_validation, add_input, has_aggregated_rows)
    ) == multiset(("oak", TODAY, 1, 0, 0))


def test_prediction_counts_resume_and_quarantine_invalid_rows(world):
    flat_curve = prediction_curve((1, 91), (1, 92))
    world.add(
        "offer_predictions",
        prediction("fine"),
        prediction("both", 0.0, predictions=flat_curve),
    )
    world.run(stream_prediction_faults)
    world.add(
        "offer_predictions",
        prediction("late", updated_at=-1),
        prediction("undated", updated_at=None),
    )
    world.add(
        "offer_predictions",
        prediction("fine"),
        prediction("unpriced", price_prediction=None),
    )
    counts_df = world.run(stream_prediction_faults, files_per_batch=1)
    assert collect_rows(counts_df) == multiset(
        (TODAY, 4, 2, 1, 0.5), (date(1969, 12, 31), 1, 0, 0, 0.0)
    )
    quarantined_df = world.output(stream_prediction_faults, "faulty_predictions")
    assert collect_rows(quarantined_df, "external_id", "reasons") == multiset(
        ("both", ["no_price", "curve"]),
        ("undated", ["undated"]),
        ("unpriced", ["no_price"]),
    )


def test_upsert_ignores_late_arriving_stale_version(world):
    world.add(
        "mirror_properties", mirror_row("kept"), mirror_row("replaced"), mirror_row("")
    )
    world.run(stream_mirror_upsert, compact_every=2)
    world.add(
        "mirror_properties",
        mirror_row("replaced", city=None, last_update_date=AS_OF),
        mirror_row(None),
    )
    world.add(
        "mirror_properties",
        mirror_row("kept", city="Old", mls_update_date=None),
        mirror_row("replaced"),
    )
    current_df = world.run(stream_mirror_upsert, files_per_batch=1, compact_every=2)
    assert collect_rows(current_df, "listing_id", "city") == multiset(
        ("kept", "Springvale"), ("replaced", None)
    )
    assert world.output(stream_mirror_upsert, "keyless").count() == 2

    world.choose(providers=["oak"])
    with pytest.raises(ValueError, match="other settings"):
        world.run(stream_mirror_upsert)


def test_partitioned_table_can_be_streamed(world, tmp_path):
    world.add("mirror_properties", mirror_row("1"))
    mirror_df = read_table(world.spark, str(world.data_dir), "mirror_properties")
    mirror_df.write.partitionBy("provider").parquet(
        str(tmp_path / "split" / "mirror_properties.parquet")
    )
    assert collect_rows(
        stream_mirror_upsert(world.spark, str(tmp_path / "split")),
        "provider",
        "listing_id",
    ) == multiset(("oak", "1"))


def add_loads_around_the_deadline(world):
    loads = {
        "at once": {"dw_update_time": NOON},
        "at the deadline": {
            "dw_update_time": NOON + minutes(10),
            "modificationtimestamp": AS_OF,
        },
        "too late": {"dw_update_time": NOON + minutes(10) + MICROSECOND},
        "too early": {"dw_update_time": NOON - MICROSECOND},
        "older change": {"modificationtimestamp": NOON - MICROSECOND},
        "undated": {"modificationtimestamp": None},
        "never written": {"dw_update_time": None},
    }
    for _ in range(2):
        world.add("landed_files", json_page(*map(feed_record, loads)))
    world.add(
        "fact_listings",
        *(fact(name, **timestamps) for name, timestamps in loads.items()),
    )
    return multiset(
        *(("oak", name, NOON, NOON + minutes(10)) for name in list(loads)[2:])
    )


def test_load_must_occur_between_change_and_deadline(world):
    expected_alerts = add_loads_around_the_deadline(world)
    assert collect_rows(world.run(stream_missing_after_grace)) == expected_alerts


def test_alerts_fire_after_deadline_and_are_retracted_by_late_arriving_loads(world):
    def run_and_collect_alerts(**params):
        return collect_rows(
            world.run(stream_missing_after_grace, **params), "listing_id"
        )

    before_midnight = AS_OF - minutes(1)
    world.add("landed_files", json_page(*map(feed_record, ["prompt", "slow", "lost"])))
    assert run_and_collect_alerts(input_ends=False) == multiset()

    world.add(
        "fact_listings",
        fact("prompt"),
        fact("ahead", modificationtimestamp=AS_OF, dw_update_time=AS_OF),
    )
    assert run_and_collect_alerts(input_ends=False) == multiset(("slow",), ("lost",))

    world.add("fact_listings", fact("slow"))
    late_records = [
        feed_record(
            listing_id, ModificationTimestamp=format_iso_timestamp(before_midnight)
        )
        for listing_id in ("ahead", "last")
    ]
    world.add(
        "landed_files",
        json_page(*late_records, feed_record("prompt"), feed_record("lost")),
    )
    assert run_and_collect_alerts() == multiset(("lost",), ("last",))
    assert collect_rows(
        world.output(stream_missing_after_grace, "alerts"), "listing_id"
    ) == multiset(("slow",), ("lost",), ("last",))
    assert collect_rows(
        world.output(stream_missing_after_grace, "withdrawn"), "listing_id"
    ) == multiset(("slow",))


CLOCK_ADVANCE_CASES = {
    "every load is slow": (
        "fact_listings",
        fact("lost", dw_update_time=NOON + timedelta(hours=3)),
    ),
    "loads have stopped": (
        "landed_files",
        landed_file('{"Message": "Busy"}', landed_at=NOON + minutes(10) + MICROSECOND),
    ),
}


@pytest.mark.parametrize("outage", CLOCK_ADVANCE_CASES)
def test_outage_raises_alerts_before_end_of_input(world, outage):
    world.add(
        "landed_files", json_page(feed_record("lost"), landed_at=NOON + minutes(10))
    )
    assert (
        collect_rows(world.run(stream_missing_after_grace, input_ends=False))
        == multiset()
    )
    world.add(*CLOCK_ADVANCE_CASES[outage])
    assert collect_rows(
        world.run(stream_missing_after_grace, input_ends=False), "listing_id"
    ) == multiset(("lost",))


def test_event_time_clock_persists_across_restarts(world):
    world.add(
        "fact_listings",
        fact("ahead", modificationtimestamp=AS_OF, dw_update_time=AS_OF),
    )
    world.run(stream_missing_after_grace, input_ends=False)
    world.add("landed_files", json_page(feed_record("long overdue")))
    assert collect_rows(
        world.run(stream_missing_after_grace, input_ends=False), "listing_id"
    ) == multiset(("long overdue",))


def test_batch_reads_only_affected_day_partitions(world):
    job = stream_missing_after_grace
    last_year = NOON.replace(year=2023)
    world.add(
        "landed_files",
        json_page(
            feed_record("old", ModificationTimestamp=format_iso_timestamp(last_year))
        ),
    )
    world.add(
        "fact_listings",
        fact("other", modificationtimestamp=last_year, dw_update_time=last_year),
    )
    for listing_id in ("1", "2"):
        world.add("fact_listings", fact(listing_id))
        world.run(job, input_ends=False)
    assert world.output(job, "open_changes/batch_id=1").count() == 0

    # Corrupt the old partition's files so that reading any of them would fail the batch.
    old_files = list((world.output_dir / job.__name__).rglob("day=2023-01-30/*/part-*"))
    assert len(old_files) == 2
    for path in old_files:
        path.write_bytes(b"unreadable")
    world.add("landed_files", json_page(feed_record("new"), landed_at=AS_OF))
    world.run(job, input_ends=False)
    assert collect_rows(
        world.output(job, "alerts/day=2024-01-30"), "listing_id"
    ) == multiset(("new",))


def test_batch_avoids_unbounded_directory_listings(world, monkeypatch):
    job = stream_missing_after_grace
    patterns = []
    original_apply = ChangeLedger.apply
    original_matching_paths = storage.matching_paths

    def apply_and_record_globs(tracker, batch_df, batch_id):
        with monkeypatch.context() as patch:
            for module in (storage, day_log):
                patch.setattr(
                    module,
                    "matching_paths",
                    lambda *args: patterns.append(args[1])
                    or original_matching_paths(*args),
                )
            original_apply(tracker, batch_df, batch_id)
            tracker.alert_overdue()

    monkeypatch.setattr(ChangeLedger, "apply", apply_and_record_globs)
    for listing_id in ("1", "2"):
        world.add("landed_files", json_page(feed_record(listing_id), landed_at=AS_OF))
        active_alerts_df = world.run(job, input_ends=False)
    assert active_alerts_df.count() == 2
    assert patterns and all(
        re.search(r"/(batch_id|increment)=\w+/[^/]*\*", pattern) for pattern in patterns
    )


@pytest.mark.parametrize("held", [True, False])
def test_deferring_alerts_avoids_false_positives_on_out_of_order_backlog(world, held):
    world.add("landed_files", json_page(feed_record("met later")))
    world.add(
        "fact_listings",
        fact("ahead", modificationtimestamp=AS_OF, dw_update_time=AS_OF),
    )
    time.sleep(0.05)
    world.add("fact_listings", fact("met later"))
    assert (
        collect_rows(
            world.run(stream_missing_after_grace, files_per_batch=1, hold_alerts=held)
        )
        == multiset()
    )
    for log_name in ("alerts", "withdrawn"):
        assert world.folder(stream_missing_after_grace, log_name).exists() != held


def test_running_job_alerts_once_warehouse_time_passes_deadline(world):
    not_due_record = feed_record(
        "new", ModificationTimestamp=format_iso_timestamp(AS_OF)
    )
    world.add("landed_files", json_page(feed_record("lost"), not_due_record))

    def add_input():
        world.add(
            "fact_listings",
            fact("ahead", modificationtimestamp=AS_OF, dw_update_time=AS_OF),
        )

    alerts_dir = world.output_dir / "stream_missing_after_grace" / "alerts"

    def has_alerts():
        return any(
            pq.read_metadata(part_file).num_rows
            for part_file in alerts_dir.glob("day=*/*/part-*")
        )

    assert collect_rows(
        run_until(world, stream_missing_after_grace, add_input, has_alerts),
        "listing_id",
    ) == multiset(("lost",))


def test_batch_replay_after_post_write_crash_does_not_duplicate_alerts(
    world, monkeypatch
):
    original_apply = ChangeLedger.apply

    def apply_and_crash(tracker, batch_df, batch_id):
        original_apply(tracker, batch_df, batch_id)
        tracker.alert_overdue()
        raise OSError("made-up outage")

    world.add("landed_files", json_page(feed_record("lost")))
    world.add(
        "fact_listings",
        fact("other", modificationtimestamp=AS_OF, dw_update_time=AS_OF),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(ChangeLedger, "apply", apply_and_crash)
        world.run(stream_missing_after_grace)
    assert world.output(stream_missing_after_grace, "alerts").count() == 1
    world.run(stream_missing_after_grace)
    assert collect_rows(
        world.output(stream_missing_after_grace, "alerts"), "listing_id"
    ) == multiset(("lost",))
