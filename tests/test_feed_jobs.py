"""Feeds against the warehouse, and feeds by themselves. All payloads are made up for the tests."""

from datetime import UTC, datetime, timedelta

from plumbline.functions.times import format_iso_timestamp
from plumbline.plans import feed_audits, feed_checks
from tests.helpers import multiset, collect_rows
from tests.world import (
    AS_OF,
    NOON,
    contact,
    event_record,
    fact,
    feed_record,
    json_page,
    landed_file,
    minutes,
    photo,
    provider,
    warehouse_event,
    xml_page,
)


def test_missing_listings_come_with_every_reason(world):
    world.add_catalog()
    not_expected = [
        feed_record("C1"),
        feed_record("2", StandardStatus="Closed"),
        feed_record("3", LivingArea=None),
    ]
    world.add(
        "landed_files",
        json_page(
            *map(feed_record, ["fine", "absent", "held", "held", "hidden", ""]),
            *not_expected,
        ),
        json_page(feed_record("edge", ModificationTimestamp="2024-01-30T23:50:00Z")),
        json_page(feed_record("fresh", ModificationTimestamp="2024-01-30T23:50:01Z")),
    )
    world.add(
        "fact_listings",
        fact("fine"),
        fact("fine", is_filter=True, modificationtimestamp=None),
        fact("absent", provider="elm", house_status="Sold"),
        fact("held", is_duplicated=True, city="Nowhere", delivery_status=None),
        fact("hidden", internetentirelistingdisplay=None),
        fact("edge", modificationtimestamp=AS_OF - minutes(10)),
        fact("extra"),
    )
    job = feed_checks.recent_feed_vs_warehouse
    assert collect_rows(world.run(job), "listing_id", "outcome", "reasons") == multiset(
        ("absent", "missing", "not_in_warehouse"),
        ("held", "missing", "duplicated,city,delivery"),
        ("hidden", "missing", "unexplained"),
        ("edge", "missing", "unexplained"),
        ("extra", "surplus", None),
    )
    assert world.verdict(job) == {
        "job": job.__name__,
        "as_of": "2024-01-31T00:00:00Z",
        "passed": False,
        "findings": 5,
        "checked": 5,
        "quarantined": 0,
    }

    last_hour = world.run(job, lookback=timedelta(hours=1), grace=timedelta(0))
    assert collect_rows(last_hour, "listing_id") == multiset(("fresh",))
    assert collect_rows(
        world.output(job, "findings/provider=oak"), "listing_id"
    ) == multiset(("fresh",))


def test_only_a_missing_agent_fails_the_roster(world):
    job = feed_checks.agent_roster_check
    world.add(
        "contacts",
        contact("1", full_name="Sam Vale", email="", office_name="A & B"),
        contact("2", full_name="Left"),
    )
    world.add(
        "landed_files",
        xml_page(["any"], ["Sam Vale", "", "", "", "A & B"], entity="agent"),
    )
    assert collect_rows(world.run(job), "full_name", "outcome") == multiset(
        ("Left", "surplus")
    )
    assert world.verdict(job)["passed"]

    world.add("landed_files", json_page({"ListAgentFullName": "New"}, entity="agent"))
    world.run(job)
    assert not world.verdict(job)["passed"]


def test_an_agent_key_needs_an_active_agent_of_its_own_provider(world):
    world.add(
        "contacts",
        contact("1"),
        contact("2", is_active=None),
        contact("3", "office"),
        contact("3", provider="elm"),
    )
    keys = {"a": "1", "b": "2", "c": "3", "d": "3", "e": ""}
    world.add(
        "landed_files",
        json_page(
            *(feed_record(each, ListAgentKeyNumeric=key) for each, key in keys.items())
        ),
    )
    assert collect_rows(world.run(feed_checks.feed_orphan_agents)) == multiset(
        ("oak", "2", 1, True), ("oak", "3", 2, False)
    )


def test_a_page_that_lands_twice_does_not_complete_its_pull(world):
    world.add(
        "landed_files",
        *(json_page({}, total=2, pull_id=1, page_no=1) for _ in range(2)),
        json_page({}, total=2, pull_id=2, page_no=1),
        landed_file("{", pull_id=2, page_no=1, landed_at=NOON + minutes(1)),
        xml_page(
            ["A"],
            ["1"],
            ["too", "wide"],
            total=2,
            pull_id=2,
            page_no=None,
            entity="media",
        ),
        landed_file('{"Message": "Busy"}', pull_id=3),
        json_page({}, {}, total=1, pull_id=4),
    )
    job = feed_audits.feed_pull_completeness
    assert collect_rows(world.run(job)) == multiset(
        (1, 2, 0, 1, 2, 1, "short"),
        (2, 3, 1, 2, 2, 2, "complete"),
        (3, 1, 1, 0, None, 0, "failed"),
        (4, 1, 0, 1, 1, 2, "excess"),
    )
    assert collect_rows(world.output(job, "findings"), "pull_id") == multiset(
        (1,), (3,)
    )


def test_income_records_replace_residential_ones_whatever_their_time(world):
    world.add(
        "landed_files",
        json_page(
            feed_record("1", ListPrice=None),
            feed_class="income",
            landed_at=NOON - minutes(60),
        ),
        json_page(
            feed_record("1"),
            feed_record("2", ListPrice=1),
            feed_record("2", ListPrice=2),
            feed_class=None,
        ),
    )
    for _ in range(2):
        merged = world.run(feed_audits.feed_precedence_merge)
        assert collect_rows(
            merged, "listing_id", "feed_class", "price", "replaced"
        ) == multiset(("1", "income", None, 1), ("2", None, 2.0, 1))


def test_scope_drops_are_counted_and_kept_records_written(world):
    world.add(
        "providers", provider(feed_scope={"min_price": 100.0, "statuses": ["Active"]})
    )
    records = [
        *[feed_record("kept")] * 2,
        feed_record("1", ListPrice=None, StandardStatus="Pending"),
        feed_record("2", StandardStatus=None),
        feed_record("3", StateOrProvince="NV"),
    ]
    world.add("landed_files", json_page(*records))
    job = feed_audits.feed_scope_filter
    assert collect_rows(world.run(job), "outcome", "records", "listings") == multiset(
        ("kept", 2, 1), ("price", 1, 1), ("status", 1, 1), ("not_comparable", 1, 1)
    )
    assert collect_rows(
        world.output(job, "records/disposition=decoded/outcome=kept"), "listing_id"
    ) == multiset(*[("kept",)] * 2)


def test_a_backfill_rerun_replaces_only_its_own_range(world):
    def history(*records):
        lines = (
            [listing_id, f"2023-{day}T00:00:00Z", status]
            for listing_id, day, status in records
        )
        return xml_page(["ListingId", "UpdateDate", "Status"], *lines, entity="history")

    def at(month, day):
        return datetime(2023, month, day, tzinfo=UTC)

    job = feed_audits.monthly_backfill
    world.add(
        "landed_files",
        history(
            ("early", "02-14", ""),
            ("1", "03-01", "SOLD"),
            ("2", "03-20", ""),
            ("3", "04-02", ""),
        ),
    )
    counts = world.run(job, start=at(2, 15), end=at(4, 23))
    assert collect_rows(
        counts, "slice_start", "slice_end", "records", "off_market"
    ) == multiset(
        (at(2, 15), at(3, 1), 0, 0),
        (at(3, 1), at(4, 1), 2, 1),
        (at(4, 1), at(4, 23), 1, 0),
    )

    world.add("landed_files", history(("late", "03-25", ""), ("outside", "04-03", "")))
    assert collect_rows(
        world.run(job, start=at(3, 10), end=at(4, 1)), "slice_start", "records"
    ) == multiset((at(3, 10), 2))

    world.choose(providers=["elm"])
    assert collect_rows(world.run(job, start=at(1, 1), end=at(12, 1))) == multiset()
    stored = feed_audits.read_history(world.spark, str(world.output_dir / job.__name__))
    assert collect_rows(stored, "listing_id") == multiset(
        ("1",), ("2",), ("3",), ("late",)
    )


def test_open_houses_that_only_one_side_knows(world):
    world.add_catalog(
        provider(field_map=[{"field": "OpenHouseKey", "own_name": "Ref"}])
    )
    announced = [
        ("both", "1"),
        ("sold", "1"),
        ("new", "1"),
        ("new", "1"),
        ("new", ""),
        ("no key", None),
        ("", "1"),
    ]
    world.add(
        "landed_files",
        json_page(
            *(event_record(each, Ref=key) for each, key in announced),
            entity="open_house",
        ),
        xml_page(["Ref", "ListingId"], ["2", "new"], entity="open_house"),
    )
    keys = {"both": 1, "sold": 2, "unannounced": 3, "plain": 4}
    world.add(
        "fact_listings",
        *(
            fact(each, listingkeynumeric=key, is_filter=key == 2)
            for each, key in keys.items()
        ),
    )
    world.add(
        "open_houses",
        *(warehouse_event(key, openhousedate=None) for key in (1, 2, 3, 3, None)),
    )
    assert collect_rows(
        world.run(feed_checks.feed_open_houses_vs_warehouse).drop("provider")
    ) == multiset(
        ("sold", "missing", 1),
        ("new", "missing", 2),
        ("no key", "missing", 0),
        ("unannounced", "surplus", 2),
    )


def test_feed_photo_counts_beside_the_warehouses(world):
    world.add(
        "landed_files",
        json_page(
            feed_record("media", Media=[{}, {}], PhotosCount=9),
            feed_record(
                "media", PhotosCount=7, ModificationTimestamp="2024-01-30T00:00:00Z"
            ),
            feed_record("declared", Media=[], PhotosCount=5),
            feed_record("absent"),
            feed_record("old", ModificationTimestamp="2024-01-29T23:59:59Z"),
        ),
        xml_page(
            ["MediaKey", "ListingId"],
            *[["a", "media"]] * 2,
            ["", "media"],
            ["a", "absent"],
            ["a", ""],
            entity="media",
        ),
    )
    world.add(
        "fact_listings",
        fact("media", listingkeynumeric=1, is_filter=True),
        fact("declared", listingkeynumeric=None),
        fact("declared", listingkeynumeric=1, modificationtimestamp=None),
    )
    world.add(
        "dim_photos",
        *[photo(1, mediaurl=None, mediastatus="Deleted")] * 3,
        photo(None),
        photo(1, provider="elm"),
    )
    assert collect_rows(
        world.run(feed_checks.feed_photos_vs_warehouse).drop("provider")
    ) == multiset(
        ("media", 2, 3, False), ("declared", 5, 0, True), ("absent", 0, 0, True)
    )
    assert collect_rows(
        world.run(feed_checks.feed_media_counts).drop("provider")
    ) == multiset(("media", 3, 1, 3, 2), ("absent", 1, 1, 0, -1))


def test_every_history_record_is_audited(world):
    world.add_catalog()
    header = ["ListingId", "County", "Origin", "AskingPrice", "Status", "AddressNumber"]
    cases = {
        ("1", "Lake", "Board", "30000", "ACTIVE", "7"): (
            False,
            False,
            False,
            False,
            True,
        ),
        ("2", "lake", "Board ", "29999.99", "HOLD", "7"): (
            True,
            True,
            False,
            True,
            False,
        ),
        ("3", "", "", "10000", "sold", "7"): (True, True, False, False, False),
        ("4", "Lake", "Board", "9999.99", "", "7"): (False, False, True, False, False),
        ("5", "Lake", "Board", "1e6", "RENTED", "7"): (False, False, True, True, False),
        ("", "Lake", "Board", "50000", "", ""): (False, False, False, False, False),
    }
    world.add(
        "landed_files",
        xml_page(header, *cases, entity="history"),
        xml_page(header, next(iter(cases)), entity="history", provider="elm"),
    )
    assert collect_rows(
        world.run(feed_audits.feed_rule_audit).drop("file_path", "listing_id")
    ) == multiset(
        *((number, "oak", *flags) for number, flags in enumerate(cases.values(), 1)),
        (1, "elm", True, True, False, False, True),
    )


def test_the_gate_counts_every_kind_of_fault_per_provider(world):
    world.add_catalog(provider(), provider("elm"), provider("silent"))
    world.add_healthy("fine", with_open_house=True)
    world.add(
        "landed_files",
        landed_file("{", pull_id=-1, page_no=1),
        json_page(pull_id=-1, page_no=1, landed_at=AS_OF + minutes(1)),
        landed_file("{", landed_at=AS_OF),
        landed_file("{", entity="agent"),
        xml_page(["any"], ["short"]),
        json_page(event_record("unknown"), entity="open_house"),
    )
    job = feed_checks.recent_feed_gate
    elm_files = [
        json_page(
            *(
                feed_record(each, ListAgentKeyNumeric="7")
                for each in ("lost", "lost", "bare")
            )
        ),
        landed_file(
            "",
            file_path="empty",
            pull_id=-1,
            page_no=2,
            landed_at=AS_OF - timedelta(days=1),
        ),
        landed_file('{"Message": "Busy"}', file_path="busy", pull_id=-2),
        json_page(pull_id=-2),
    ]
    world.add("landed_files", *(file | {"provider": "elm"} for file in elm_files))
    world.add("fact_listings", fact("bare", provider="elm", listingkeynumeric=-1))
    world.add("open_houses", warehouse_event(-1, provider="elm"))
    assert collect_rows(world.run(job)) == multiset(
        ("oak", 1, 0, 0, 0, 2, 1, 0, 0, True),
        ("elm", 2, 1, 2, 1, 0, 0, 1, 2, False),
        ("silent", *[0] * 8, False),
        ("ALL", 3, 1, 2, 1, 2, 1, 1, 2, False),
    )
    assert not world.verdict(job)["passed"]
    named = world.output(job, "findings/provider=elm").selectExpr(
        "outcome", "coalesce(listing_id, agent_key, file_path)"
    )
    assert collect_rows(named) == multiset(
        ("missing", "lost"),
        ("no_photos", "lost"),
        ("no_photos", "bare"),
        ("orphan_agents", "7"),
        ("events_surplus", "bare"),
        ("unread_pages", "empty"),
        ("unread_pages", "busy"),
    )

    world.choose(providers=["oak"])
    world.run(job)
    assert world.verdict(job)["passed"]


def test_backlog_spells_follow_what_each_midnight_could_see(world):
    def on(day, hour=12, minute=0):
        return datetime(2024, 1, day, hour, minute, tzinfo=UTC)

    changes = [
        ("twice", on(20), on(20)),
        ("twice", on(28), on(28)),
        ("prompt", on(26), on(26)),
        *[
            ("just due", on(29, 23, 50), on(29)),
            ("in grace", on(29, 23, 51), on(29)),
            ("at midnight", on(26), on(28, 0)),
        ],
        ("chasing", on(26), on(26)),
        ("chasing", on(27), on(27)),
        ("too late", on(26), on(31, 0)),
    ]
    loads = [
        ("twice", on(20), on(27, 0)),
        ("prompt", on(26), on(26, 13)),
        ("at midnight", on(26), None),
        ("chasing", on(26), on(27)),
        ("chasing", on(29), on(29)),
        ("in grace", None, on(1)),
    ]
    pages = [
        json_page(
            feed_record(name, ModificationTimestamp=format_iso_timestamp(at)),
            landed_at=seen,
        )
        for name, at, seen in changes * 2
    ]
    world.add("landed_files", *pages)
    world.add(
        "fact_listings",
        *(
            fact(name, modificationtimestamp=at, dw_update_time=seen)
            for name, at, seen in loads
        ),
    )
    job = feed_checks.warehouse_backlog_history
    assert collect_rows(world.run(job).drop("provider")) == multiset(
        ("twice", on(25).date(), 3, on(28).date(), "not_in_warehouse"),
        ("twice", on(29).date(), 3, None, "stale"),
        ("just due", on(30).date(), 2, None, "not_in_warehouse"),
        ("in grace", on(31).date(), 1, None, "stale"),
        ("at midnight", on(29).date(), 3, None, "not_in_warehouse"),
        ("chasing", on(27).date(), 3, on(30).date(), "not_in_warehouse"),
    )
    one_day = world.run(job, first_day=on(21).date(), last_day=on(21).date())
    assert collect_rows(one_day, "listing_id", "runs") == multiset(("twice", 1))
