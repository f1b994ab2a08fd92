"""Test warehouse, mirror and portal reconciliation against the serving store, using hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest

from plumbline.plans import mirror_checks, portal_checks, serving_checks
from tests.helpers import multiset, collect_rows
from tests.world import (
    AS_OF,
    NOON,
    contact,
    document,
    fact,
    minutes,
    mirror_row,
    open_house,
    photo,
    place,
    portal_file,
    provider,
    tracking_row,
)


def test_alignment_gate_respects_provider_filter_and_thresholds(world):
    world.add_catalog(provider("oak"), provider("silent"))
    world.add("fact_listings", *map(fact, ["fine", "fine too", "bare", "lost"]))
    world.add(
        "serving_listings",
        *map(document, ["fine", "fine too", "extra"]),
        document("bare", assets=None),
    )
    job = serving_checks.serving_alignment_gate
    assert collect_rows(world.run(job, max_ratio_pct=75)) == multiset(
        ("oak", 4, 1, 1, 1, 75.0, True),
        ("silent", 0, 0, 0, 0, None, False),
        ("ALL", 4, 1, 1, 1, 75.0, False),
    )
    assert not world.verdict(job)["passed"]
    assert collect_rows(
        world.output(job, "findings"), "listing_id", "outcome"
    ) == multiset(("lost", "missing"), ("extra", "surplus"), ("bare", "no_photos"))

    world.choose(providers=["oak"])
    windowed_df = world.run(job, start=NOON - minutes(1), max_ratio_pct=50)
    assert collect_rows(windowed_df) == multiset(
        ("oak", 4, 1, 0, 1, 50.0, True), ("ALL", 4, 1, 0, 1, 50.0, True)
    )
    assert world.verdict(job)["passed"]


def test_listing_comparison_uses_latest_indexed_document(world):
    world.add("fact_listings", fact("1"), fact("2"))
    world.add(
        "serving_listings",
        document("1", listing_status="PENDING", updated_at=None),
        document("1", updated_at=1),
        document("1", listing_status="PENDING", updated_at=2, to_delete=True),
        document("2", document_id="a"),
        document("2", document_id="b", listing_status="PENDING"),
    )
    assert collect_rows(
        world.run(serving_checks.warehouse_vs_serving_listings)
    ) == multiset(("oak", "2", "status", "Active", "PENDING"))


def test_expected_photo_count_is_zero_without_delivered_photos(world):
    world.add("fact_listings", fact("1", listingkeynumeric=1))
    world.add(
        "dim_photos",
        photo(1, provider="elm"),
        photo(1, delivery_code=404),
        photo(1, mediaurl=None),
    )
    world.add("serving_listings", document("1"))
    assert collect_rows(
        world.run(serving_checks.warehouse_vs_serving_photos)
    ) == multiset(("oak", "1", "too_many", 0, 3, 3))


def test_contact_comparison_uses_latest_active_versions(world):
    world.add("providers", provider(contacts_inline=False))
    world.add(
        "contacts",
        contact("a", full_name="Old", mls_update_date=None),
        contact("a", full_name="Sam Vale", phone="555-0100"),
        contact("a", full_name="Inactive", is_active=False, mls_update_date=AS_OF),
        contact("o", "office"),
    )
    world.add(
        "fact_listings",
        fact("1", agentkeynumeric="a", officekeynumeric="o"),
        fact("2", agentkeynumeric="a"),
    )
    world.add("serving_listings", document("1"), document("2"))
    assert collect_rows(
        world.run(serving_checks.warehouse_vs_serving_contacts)
    ) == multiset(
        ("oak", "1", "agent_phone", "555-0100", ""), ("oak", "2", "surplus", None, None)
    )


def test_zip_coverage_is_computed_per_provider(world):
    zip_flags = [("1", False), ("1", True), ("2", None), ("3", True), ("idle", True)]
    world.add(
        "places",
        *(
            place(n, kind="zip", place_name=code, is_enabled=flag)
            for n, (code, flag) in enumerate(zip_flags)
        ),
    )
    listing_flags = [("1", True), ("1", None), ("2", False), ("3", False), ("4", True)]
    world.add(
        "serving_listings",
        *(
            document(None, zip_code=code, in_service_area=flag)
            for code, flag in listing_flags
        ),
    )
    world.add(
        "serving_listings",
        document("x", provider="elm", zip_code="1"),
        document("y", zip_code="idle", to_index=False),
    )
    job = serving_checks.zip_coverage_check
    assert collect_rows(
        world.run(job), "provider", "zip_code", "outcome", "misaligned_pct"
    ) == multiset(
        ("oak", "1", "aligned", 75.0),
        ("oak", "2", "out_of_service", 75.0),
        ("oak", "3", "flag_differs", 75.0),
        ("oak", "4", "uncovered", 75.0),
        ("elm", "1", "aligned", 0.0),
    )
    assert ("ALL", 5, 3, 60.0) in collect_rows(world.output(job, "totals"))
    assert not world.verdict(job)["passed"]
    assert collect_rows(world.run(serving_checks.idle_coverage_zips)) == multiset(
        ("idle", 1)
    )


def test_portal_rows_are_matched_by_id_within_their_region(world):
    world.add_catalog()
    world.add(
        "landed_files",
        portal_file(
            "found,Oak,,,,,1",
            "held,OAK,,,,,2",
            "b,oak,,2 Elm St,,,9",
            "a,oak,,1 Elm St,,90001,9",
        ),
        portal_file("found,,,,,,0", region_type="city", region_key="A2"),
    )
    world.add("serving_listings", document("found", provider=None, listing_status=None))
    world.add(
        "fact_listings",
        fact("held", is_filter=True),
        fact("held", provider="elm", zipcode=None),
    )
    trace_df = world.run(portal_checks.portal_missing_trace)
    assert collect_rows(
        trace_df, "region_key", "listing_id", "warehouse_listings", "reason"
    ) == multiset(
        ("Lake", "held", 2, "zip"),
        *(
            (region, listing_id, 0, "not_in_warehouse")
            for region, listing_id in [("Lake", "a"), ("Lake", "b"), ("A2", "found")]
        ),
    )
    assert collect_rows(world.run(portal_checks.portal_oldest_missing)) == multiset(
        ("county", "Lake", "oak", 2, "a", 9, "1 Elm St, , 90001"),
        ("city", "A2", "", 1, "NA", 0, "NA"),
    )
    report_df = world.run(
        portal_checks.portal_coverage_report, region_type="county", regions=["Lake"]
    )
    assert collect_rows(report_df) == multiset(
        ("county", "Lake", "oak", 4, 1, 3, 25.0, False)
    )
    with pytest.raises(ValueError, match="region_type"):
        world.run(portal_checks.portal_coverage_report, region_type="state")


def test_portal_coverage_aggregates_by_provider_and_supports_strict_type_filter(world):
    world.add_catalog()
    world.add(
        "landed_files",
        portal_file(
            "1,Oak,House,,,,",
            "2,oak_ls,,,,,",
            "3,OAK,Barn,,,,",
            "4,Oak,,,,,",
            "5,,,,,,",
        ),
    )
    world.add(
        "serving_listings",
        document("1"),
        document("1", assets=[], updated_at=0),
        document("2", assets=[]),
    )
    assert collect_rows(world.run(portal_checks.portal_provider_summary)) == multiset(
        ("oak", 4, 2, 1, 50.0, 50.0), ("other", 1, 0, 0, 0.0, None)
    )
    strict_report_df = world.run(
        portal_checks.portal_coverage_report,
        strict_sources=["OAK"],
        home_types=["house"],
    )
    assert collect_rows(strict_report_df, "source_name", "sampled") == multiset(
        ("oak", 1), ("oak_ls", 1), ("", 1)
    )


def test_mirror_check_warns_on_mismatches_and_fails_on_missing_keys(world):
    world.add_catalog()
    recently_updated_row = mirror_row("unsettled", mls_update_date=AS_OF - minutes(300))
    world.add(
        "mirror_properties",
        *map(mirror_row, ["twice", "lost", "copy"]),
        recently_updated_row,
    )
    world.add(
        "metadata_tracking",
        tracking_row("copy", is_app_primary=False),
        tracking_row("lost", is_app_primary=None),
    )
    world.add(
        "serving_listings",
        *map(document, ["twice", "twice"]),
        document("extra", site=None),
    )
    world.add("serving_listings", document("own", listing_type="OWN"))
    job = mirror_checks.mirror_vs_serving_verdict
    assert collect_rows(world.run(job)) == multiset(
        ("oak", 3, 1, 1, 1, 1, 0, 1, "warn")
    )
    assert world.verdict(job)["passed"]

    world.add("serving_listings", document("", document_id="no id"))
    assert collect_rows(world.run(job, start=NOON - minutes(1))) == multiset(
        ("oak", 3, 1, 1, 1, 0, 1, 1, "fail")
    )
    assert not world.verdict(job)["passed"]
    assert collect_rows(world.output(job, "keyless_documents")) == multiset(
        ("oak", "no id")
    )


def test_open_houses_are_compared_per_event(world):
    def make_open_house_document(listing_id, *labels):
        late_evening_ms = int(
            datetime(2024, 2, 4, 7, 59, tzinfo=UTC).timestamp() * 1000
        )
        events = [
            {"start_ms": late_evening_ms, "time_label": label} for label in labels
        ]
        return document(listing_id, open_house=events, has_open_house=True)

    outcomes = ["match", "missing", "wrong", "faulty", "masked"]
    times_in_date_fields = {
        "fromtime": "00:00",
        "fromdate": "2024-02-03 09:00:00",
        "todate": "2024-02-03T12:30:00",
    }
    world.add_catalog()
    world.add("mirror_properties", *map(mirror_row, outcomes))
    world.add(
        "metadata_tracking",
        *(
            tracking_row(listing_id, is_app_primary=False)
            for listing_id in ("masked", "surplus")
        ),
    )
    world.add(
        "open_houses",
        *map(open_house, ["match", "match", "missing", "wrong", "masked"]),
        *(
            open_house(listing_id, **times_in_date_fields)
            for listing_id in ("match", "wrong")
        ),
        open_house("match", todate="01/29/2024"),
        open_house("faulty", totime="noon"),
    )
    world.add(
        "serving_listings",
        make_open_house_document("match", "9:00AM-12:30PM", "1:00-4:00pm"),
        make_open_house_document("wrong", "1:00-4:00PM", "1:00-4:00PM"),
        *(
            make_open_house_document(listing_id, "1:00-4:00PM")
            for listing_id in ("faulty", "surplus")
        ),
    )
    result_df = world.run(mirror_checks.open_house_schedule_check)
    assert collect_rows(result_df, "listing_id", "outcome") == multiset(
        *((outcome, outcome) for outcome in [*outcomes, "surplus"])
    )
    assert world.verdict(mirror_checks.open_house_schedule_check)["findings"] == 4


def test_photo_totals_count_only_listings_in_both_stores(world):
    world.add_catalog()
    world.add("mirror_properties", mirror_row("same"))
    world.add("serving_listings", document("same"), document("unknown"))
    world.run(mirror_checks.mirror_photo_drift)
    assert world.verdict(mirror_checks.mirror_photo_drift)["passed"]

    world.add(
        "mirror_properties",
        mirror_row("old", photos=["a"]),
        mirror_row("new", photos=list("abcd")),
    )
    world.add(
        "serving_listings",
        document("old", updated_at=0),
        document("new", updated_at=2**40),
    )
    world.run(mirror_checks.mirror_photo_drift)
    assert collect_rows(
        world.output(mirror_checks.mirror_photo_drift, "summary")
    ) == multiset(("oak", 4, 1, 8, 9, False))
    spot_check_df = world.run(mirror_checks.photo_spot_check)
    assert collect_rows(spot_check_df) == multiset(
        ("oak", "new", 4, 3, "missing", False)
    )


def test_spot_check_evaluates_every_listing_in_window(world):
    world.add_catalog()
    window_start = int((AS_OF - timedelta(days=1)).timestamp())
    world.add(
        "mirror_properties",
        *(mirror_row(str(number), photos=list("abcd")) for number in range(-1, 600)),
    )
    world.add(
        "serving_listings",
        *(
            document(str(number), updated_at=window_start + number)
            for number in range(-1, 600)
        ),
    )
    assert world.run(mirror_checks.photo_spot_check).count() == 600
