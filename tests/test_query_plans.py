"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from plumbline.catalog import JOBS
from plumbline.listings.feeds import is_comparable
from plumbline.listings.keys import has_listing_key
from plumbline.listings.tracking import audit_stage_order
from plumbline.sources.envelopes import parse_envelope_records
from plumbline.sources.feeds import listing_records
from plumbline.sources.pages import filter_accepted
from plumbline.sources.portal import parse_portal_records
from plumbline.sources.tables import read_table
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    plan,
    collect_rows,
    settings,
    max_shuffled_rows,
)
from tests.world import NOON, fact, feed_record, json_page, landed_file

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    formatted_plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    ]


def test_filters_on_decoded_records_do_not_reparse(world):
    world.add_catalog()
    files_df, providers_df = (
        read_table(world.spark, str(world.data_dir), name)
        for name in ("landed_files", "providers")
    )
    cases = [
        (listing_records(files_df), is_comparable()),
        (parse_envelope_records(files_df, providers_df, gated=True), has_listing_key()),
        (parse_portal_records(files_df), col("outcome") == "kept"),
    ]
    with settings(world.spark, UNTRUNCATED_PLAN_CONF):
        for decoded_df, predicate in cases:
            base_plan, filtered_plan = plan(decoded_df), plan(
                filter_accepted(decoded_df).filter(predicate)
            )
            parse_calls = [
                re.findall(r"from_(?:json|xml|csv)\(", text)
                for text in (base_plan, filtered_plan)
            ]
            assert parse_calls[0] and sorted(parse_calls[0]) == sorted(parse_calls[1])
            assert not re.search(r"\bExchange", filtered_plan)


def test_provider_filter_is_pushed_down_and_nested_columns_are_pruned(world):
    world.choose(providers=["oak"])
    with settings(world.spark, UNTRUNCATED_PLAN_CONF):
        scan = re.search(
            r"FileScan .*", plan(world.run(JOBS["newest_predicted_listings"]))
        )[0]
    assert (
        "EqualTo(current_listing.provider,oak)" in scan
        and "GreaterThanOrEqual(created_at," in scan
    )
    assert not re.search("assets|experts_info|open_house|zip_code", scan)


def test_rules_are_evaluated_before_shuffle(world):
    world.add_catalog()
    assert shuffled_columns(world.run(JOBS["mirror_eligibility"])) == [
        {
            "provider",
            "listing_id",
            "mls_update_date",
            "last_update_date",
            "failed_rule",
            "eligible_v1",
            "eligible_v2",
        }
    ]


def test_latest_rows_are_joined_without_extra_shuffle(world):
    with settings(world.spark, LARGE_SCALE_CONF):
        tables = (
            read_table(world.spark, str(world.data_dir), name)
            for name in ("metadata_tracking", "mirror_properties")
        )
        assert len(shuffled_columns(audit_stage_order(*tables))) == 2


def test_table_partitioned_by_listing_key_is_not_reshuffled(world):
    facts_df = read_table(world.spark, str(world.data_dir), "fact_listings")
    world.choose(tables={"fact_listings": facts_df.repartition(5, "provider", "mlsid")})
    assert len(shuffled_columns(world.run(JOBS["publishable_modes"]))) == 1


@pytest.mark.parametrize("name", ["prediction_curve_faults", "open_house_time_labels"])
def test_row_wise_jobs_do_not_shuffle(world, name):
    assert shuffled_columns(world.run(JOBS[name])) == []


@pytest.mark.parametrize(
    "name, table",
    [
        ("contact_enrichment", "mirror_properties"),
        ("description_attribution", "mirror_properties"),
        ("warehouse_vs_serving_contacts", "fact_listings"),
        ("neighborhood_assignment", "fact_listings"),
    ],
)
def test_salted_lookups_scan_listings_once(world, written, name, table):
    world.add_catalog()
    world.add_healthy("1")
    with settings(world.spark, LARGE_SCALE_CONF | UNTRUNCATED_PLAN_CONF):
        result_df = world.run(JOBS[name])
        assert (
            sum(plan(df).count(f"/{table}.parquet") for df in (*written, result_df))
            == 1
        )


@pytest.mark.parametrize(
    "name",
    [
        "landing_incremental_load",
        "raw_envelope_ingest",
        "feed_precedence_merge",
        "recent_feed_gate",
    ],
)
def test_payload_column_is_not_shuffled(world, written, name):
    world.add_catalog()
    with settings(world.spark, LARGE_SCALE_CONF):
        for listing_id in "12":
            world.add_healthy(listing_id)
            world.run(JOBS[name])
        shuffles = [columns for df in written for columns in shuffled_columns(df)]
    assert shuffles and not any("payload" in columns for columns in shuffles)


def test_facts_are_filtered_to_changed_listings_before_shuffle(world, written):
    world.add_healthy("1")
    world.run(JOBS["recent_feed_vs_warehouse"])
    plan_above_scan = (
        plan(written[-1])
        .rpartition("Exchange hashpartitioning(provider")[0]
        .partition("WindowGroupLimit")[2]
    )
    assert re.search(
        r"Exchange hashpartitioning.*Filter \(wanted#\d+ OR", plan_above_scan, re.DOTALL
    )


def test_facts_are_prefiltered_before_shuffle_when_broadcast_is_disabled(
    world, written
):
    world.add_healthy("changed")
    old_timestamp = NOON.replace(year=2020)
    world.add(
        "fact_listings",
        *(fact(str(i), modificationtimestamp=old_timestamp) for i in range(2_000)),
    )
    with settings(world.spark, LARGE_SCALE_CONF):
        world.run(JOBS["recent_feed_vs_warehouse"])
        assert 0 < max_shuffled_rows(written[-1], "dw_update_time") < 20


def test_daily_check_scans_one_day_of_stored_records(world, written):
    last_year = NOON.replace(year=2023)
    old_change = feed_record("old", ModificationTimestamp="2023-01-30T12:00:00Z")
    world.add(
        "landed_files",
        json_page(old_change, landed_at=last_year),
        landed_file("{", landed_at=last_year),
    )
    world.run(JOBS["landing_incremental_load"])
    world.add(
        "landed_files",
        json_page(feed_record("new"), old_change),
        landed_file("{", file_path="cut today"),
    )
    world.add("landed_files", landed_file("{", landed_at=last_year))
    world.run(JOBS["landing_incremental_load"])
    # Corrupt the first load's files so that the check fails if it reads them.
    for path in world.output_dir.glob("*/store/records/load=1/**/part-*"):
        path.write_bytes(b"unreadable")

    written.clear()
    job = JOBS["recent_feed_vs_warehouse"]
    with settings(world.spark, UNTRUNCATED_PLAN_CONF):
        assert collect_rows(world.run(job), "listing_id") == multiset(("new",))
        scans = [
            scan
            for df in written
            for scan in re.findall("FileScan .*/store/records.*", plan(df))
        ]
    decoded_filters, quarantined_filters = (
        scan.partition("PushedFilters")[2] for scan in scans
    )
    assert (
        "GreaterThanOrEqual(change_day,2024-01-30)" in decoded_filters
        and "GreaterThanOrEqual(landed_at," in quarantined_filters
    )
    assert collect_rows(
        world.output(job, "records/disposition=quarantined"), "file_path"
    ) == multiset(("cut today",))


def test_clock_skew_bound_prunes_landed_files_without_a_store(world, written):
    for name, hours in (("a little early", 13), ("implausibly early", 14)):
        world.add(
            "landed_files",
            json_page(feed_record(name), landed_at=NOON - timedelta(hours=hours)),
        )
    job = JOBS["recent_feed_vs_warehouse"]
    assert world.run(job).count() == 2
    world.choose(clock_skew=timedelta(hours=1))
    written.clear()
    with settings(world.spark, UNTRUNCATED_PLAN_CONF):
        assert collect_rows(world.run(job), "listing_id") == multiset(
            ("a little early",)
        )
        assert "GreaterThanOrEqual(landed_at,2024-01-29" in plan(written[0])
