"""Test cross-store reconciliation and lineage using synthetic listings and hand-computed expected rows."""

from datetime import UTC, datetime
from decimal import Decimal

from plumbline.plans import (
    mirror_checks,
    portal_checks,
    prediction_checks,
    serving_checks,
    stage_checks,
    tracking_checks,
)
from tests.helpers import multiset, collect_rows
from tests.world import (
    AS_OF,
    EVENT_MILLIS,
    PRICE,
    document,
    duplicate_fact,
    envelope,
    event_record,
    fact,
    json_page,
    landed_file,
    minutes,
    mirror_row,
    portal_file,
    prediction,
    provider,
    raw_file,
    stage_row,
    tracking_row,
    warehouse_event,
    xml_page,
)


def epoch_seconds(*date_parts: int) -> int:
    return int(datetime(*date_parts, tzinfo=UTC).timestamp())


def test_only_complete_and_advertised_open_houses_are_compared(world):
    warehouse_counts = {
        "same": 2,
        "missing": 1,
        "too_few": 2,
        "too_many": 1,
        "surplus": 1,
    }
    serving_counts = {
        "same": 2,
        "missing": 1,
        "too_few": 1,
        "too_many": 2,
        "surplus": 1,
    }
    for key, (name, count) in enumerate(warehouse_counts.items()):
        world.add(
            "fact_listings",
            fact(name, listingkeynumeric=key, is_filter=name == "surplus"),
        )
        world.add(
            "open_houses",
            *[warehouse_event(key)] * count,
            warehouse_event(key, provider="elm"),
        )
        advertised = None if name == "missing" else True
        world.add(
            "serving_listings",
            document(
                name, has_open_house=advertised, open_house=[{}] * serving_counts[name]
            ),
        )
    required_fields = ("openhousedate", "openhousestarttime", "openhouseendtime")
    world.add(
        "open_houses",
        *(warehouse_event(0, **{field: None}) for field in required_fields),
    )
    world.add("serving_listings", document("same", to_index=False))
    assert collect_rows(
        world.run(serving_checks.warehouse_vs_serving_open_houses).drop("provider")
    ) == multiset(
        ("missing", "missing", 1, 0),
        ("too_few", "too_few", 2, 1),
        ("too_many", "too_many", 1, 2),
        ("surplus", "surplus", 0, 1),
    )


def test_traces_served_listings_missing_or_ineligible_in_warehouse(world):
    start = epoch_seconds(2020, 1, 1)
    world.add_catalog()
    world.add(
        "serving_listings",
        *map(document, ["copy", "copy", "sold", "hidden", "contingent"]),
        *[
            document("absent", list_date=start),
            document("old", list_date=start - 1),
            document("undated", list_date=None),
        ],
        document("copy", to_delete=True),
    )
    world.add(
        "fact_listings",
        duplicate_fact("copy", "original", zipcode=None),
        fact("sold", house_status="Sold", primary_listing_id="ignored"),
        fact("hidden", internetentirelistingdisplay=False),
        fact("contingent", house_status="Contingent", delivery_status=500),
    )
    assert collect_rows(
        world.run(serving_checks.serving_lead_trace).drop("provider")
    ) == multiset(
        ("copy", 2, "duplicated", "original"),
        ("sold", 1, "status", None),
        ("hidden", 1, "unexplained", None),
        ("absent", 1, "not_in_warehouse", None),
    )


def test_reports_ids_sampled_in_multiple_regions(world):
    world.add(
        "landed_files",
        portal_file(
            "1,A,,1 Elm,,,", "1,B,,2 Elm,,,", "2,A,,,,,", "3,A,,x,,,", "4,A,,x,,,"
        ),
        portal_file(
            "1,C,,2 Elm,,,",
            "2,A,,,,,",
            "3,A,Farm,x,,,",
            region_type="city",
            region_key="A1",
        ),
        portal_file(
            "1,A,,9 Oak,,90001,",
            "4,A,,x,,90002,",
            region_type="zip_code",
            region_key="90001",
        ),
    )
    assert collect_rows(world.run(portal_checks.portal_region_overlap)) == multiset(
        ("1", 3, "city:A1,county:Lake,zip_code:90001", 2),
        ("2", 2, "city:A1,county:Lake", 0),
    )


def test_photo_coverage_uses_latest_regional_document_per_listing(world):
    world.add(
        "landed_files", portal_file(*(f"{listing_id},A,,,,," for listing_id in "12349"))
    )
    world.add(
        "serving_listings",
        document("1"),
        document("1", assets=[], updated_at=0),
        document("2", listing_status=None),
        document("3"),
        *[
            document("4", assets=[{}] * 2),
            document("5", assets=None),
            document("6", provider="elm"),
        ],
        document("9", listing_status="OFF-MARKET"),
        document("9", county="Hill"),
        document(""),
    )
    assert collect_rows(world.run(portal_checks.portal_photo_coverage)) == multiset(
        ("county", "Lake", "oak", 5, 4, 1, 1, 75.0),
        ("county", "Lake", "elm", 1, 0, 0, 0, None),
    )


def test_remarks_funnel_tracks_remarks_through_staging_and_serving(world):
    world.add_catalog(provider(), provider("silent"))
    world.add(
        "mirror_properties",
        *map(mirror_row, ["through", "nulled", "unstaged", "unserved"]),
        mirror_row(
            "blank", attributes={"additional_remarks": ""}, listing_status="New"
        ),
        mirror_row("none", attributes={}),
        mirror_row("bare", attributes=None),
        mirror_row("out", state="NV"),
    )
    world.add(
        "stage_records",
        *(
            stage_row(name, "staging")
            for name in ("through", "nulled", "unserved", "none")
        ),
        stage_row("nulled", "staging", additional_remarks=None, last_update_date=AS_OF),
        stage_row("unstaged", "mapped", additional_remarks="x"),
    )
    world.add(
        "serving_listings",
        *(
            document(name, to_index=False)
            for name in ("through", "nulled", "unstaged", "none") * 2
        ),
    )
    assert collect_rows(world.run(mirror_checks.remarks_funnel)) == multiset(
        ("oak", 7, 5, 3, 2, 1, 1, 2, True), ("silent", *[0] * 7, False)
    )


def test_reconciles_mirror_and_serving_keys(world):
    world.add_catalog()
    world.add(
        "mirror_properties",
        *map(mirror_row, ["matched", "masked", "missing", "own"]),
        mirror_row("unsettled", mls_update_date=AS_OF - minutes(300)),
        mirror_row("bare", attributes=None),
    )
    world.add(
        "metadata_tracking",
        *(
            tracking_row(name, is_app_primary=False)
            for name in ("matched", "masked", "unsettled")
        ),
        *[
            tracking_row("missing", is_app_primary=None),
            tracking_row("missing", is_app_primary=False, last_update_date=0),
        ],
    )
    world.add(
        "serving_listings",
        *map(document, ["matched", "matched", "unsettled", None]),
        document("own", listing_type="OWN"),
        document("missing", address1="Undisclosed Address"),
    )
    assert collect_rows(
        world.run(mirror_checks.mirror_vs_serving_keys).drop("provider")
    ) == multiset(
        ("matched", "matched", 2),
        ("masked", "masked", 0),
        ("missing", "missing", 0),
        ("own", "missing", 0),
        ("unsettled", "surplus", 1),
    )


def test_checks_primary_flags_against_documents_from_past_year(world):
    primary_flags = {
        "sold": True,
        "aged": True,
        "unstated": True,
        "copy": False,
        "quiet copy": False,
        "unknown": None,
        "idle": None,
    }
    start = epoch_seconds(2023, 1, 31)
    world.add(
        "metadata_tracking",
        *(
            tracking_row(name, is_app_primary=flag)
            for name, flag in primary_flags.items()
        ),
    )
    world.add(
        "serving_listings",
        *(
            document(name, listing_status="MLS_SOLD")
            for name in ("sold", "copy", "quiet copy")
        ),
        document("aged", list_date=start - 1),
        document("unstated", listing_status=None),
        document("untracked"),
        document("copy", list_date=start),
        document("unknown"),
        document("idle", address1="Undisclosed Address"),
    )
    assert collect_rows(
        world.run(tracking_checks.primary_flag_check).drop("provider")
    ) == multiset(
        ("aged", "primary_not_served", 0, 0),
        ("unstated", "primary_not_served", 0, 0),
        ("copy", "secondary_live", 1, 1),
        ("unknown", "unknown_live", 1, 0),
    )


def test_lineage_reports_first_store_missing_each_listing(world):
    stores = ["mirror", "raw", "mapped", "normalized", "tracking", "serving"]
    ids_by_store = {
        store: [name for name in [*stores, "all", ""] if name != store]
        for store in stores
    }
    world.add("mirror_properties", *map(mirror_row, ids_by_store["mirror"] * 2))
    world.add(
        "landed_files",
        raw_file(*map(envelope, ids_by_store["raw"])),
        landed_file('[{"data": {"property_id": "raw"}}', "raw"),
    )
    world.add(
        "stage_records",
        *(
            stage_row(name, stage)
            for stage in stores[2:4]
            for name in ids_by_store[stage]
        ),
    )
    world.add("metadata_tracking", *map(tracking_row, ids_by_store["tracking"]))
    world.add(
        "serving_listings",
        *(document(name, to_delete=True) for name in ids_by_store["serving"]),
    )
    assert collect_rows(world.run(stage_checks.record_lineage)) == multiset(
        ("oak", "all", *[True] * 6, None),
        *(("oak", name, *(store != name for store in stores), name) for name in stores),
    )


def test_each_stage_is_recomputed_from_latest_envelope(world):
    world.add_catalog()
    world.add_healthy("fine", "spaced", "cheap", "bad zip")
    updated_envelopes = [
        envelope("spaced", city="Old"),
        envelope("spaced", display_address=" 1  Main St", city="Nowhere"),
        envelope("cheap", listing_price="1200", listing_status=""),
        envelope("bad zip", zip_code="9", listing_status="active"),
        envelope("lost"),
    ]
    world.add("landed_files", raw_file(*updated_envelopes, landed_at=AS_OF))
    world.add("stage_records", stage_row("no envelope", "mapped"))
    missing_listing = ("lost", "missing", None, None)
    city_mismatch = ("spaced", "city", "Nowhere", "Springvale")
    expected = {
        "mapped": [
            missing_listing,
            city_mismatch,
            ("spaced", "display_address", " 1  Main St", "1 Main St"),
            ("cheap", "listing_price", "1200.00", "500000.00"),
            ("cheap", "listing_status", "", "Active"),
            ("bad zip", "listing_status", "active", "Active"),
        ],
        "normalized": [missing_listing, city_mismatch],
        "app": [
            missing_listing,
            ("spaced", "county", None, "Lake"),
            ("spaced", "area_key", None, "A1"),
        ],
    }
    assert collect_rows(
        world.run(stage_checks.mapped_stage_check).drop("provider")
    ) == multiset(*expected["mapped"])
    assert collect_rows(
        world.run(stage_checks.app_stage_check).drop("provider")
    ) == multiset(*expected["app"])
    assert collect_rows(
        world.run(stage_checks.stage_chain_check).drop("provider")
    ) == multiset(
        *((*row, stage) for stage, findings in expected.items() for row in findings)
    )


def test_photos_and_open_houses_are_recomputed_from_feeds(world):
    def make_open_house_document(listing_id, *events):
        open_houses = [
            event and {"start_ms": event[0], "time_label": event[1]} for event in events
        ]
        return document(listing_id, open_house=open_houses, to_index=False)

    world.add_catalog(
        provider(),
        provider("elm", field_map=[{"field": "ListingId", "own_name": "Ref"}]),
    )
    media = [["fine", key] for key in ("a", "b", "b", "c", "")] + [
        ["short", ""],
        ["lost", "a"],
        ["", "a"],
    ]
    at_midnight = {
        "OpenHouseStartTime": "2024-02-03T08:00:00Z",
        "OpenHouseEndTime": "2024-02-03T20:05:59Z",
    }
    events = [
        event_record("fine", **at_midnight),
        event_record("fine"),
        event_record("fine", ""),
        event_record("lost"),
        event_record("twins"),
        event_record("twins", "E2"),
        event_record("twins", "E3", **at_midnight),
        event_record("cancelled"),
        event_record("cancelled", OpenHouseEndTime="soon"),
    ]
    world.add(
        "landed_files",
        xml_page(["ListingId", "MediaKey"], *media, entity="media"),
        json_page(*events, entity="open_house"),
        json_page(
            event_record("ignored", Ref="own name"), entity="open_house", provider="elm"
        ),
    )
    default_event = (EVENT_MILLIS, "1:00-4:00pm")
    world.add(
        "serving_listings",
        make_open_house_document("fine", default_event),
        make_open_house_document("short", default_event),
        document("twins"),
        make_open_house_document("cancelled", (5, None), None, (None, "x")),
    )
    assert collect_rows(
        world.run(stage_checks.photo_event_stage_check).drop("provider")
    ) == multiset(
        ("short", "photos", "0", "3"),
        (
            "twins",
            "open_house",
            "1706947200000 12:00AM-12:05PM" + f",{EVENT_MILLIS} 1:00-4:00PM" * 2,
            "",
        ),
        ("cancelled", "open_house", "", " , X,5 "),
        ("lost", "missing", None, None),
        ("own name", "missing", None, None),
    )


def test_counts_accepted_listings_by_prediction_outcome(world):
    world.add_catalog()
    listing_ids = [
        "priced",
        "priced too",
        "unpriced",
        "unpredicted",
        "unlinked",
        "unserved",
        "rejected later",
    ]
    world.add(
        "landed_files",
        raw_file(*map(envelope, listing_ids), envelope("rejected later", zip_code="x")),
    )
    world.add(
        "serving_listings",
        *map(document, listing_ids[:5]),
        document("unlinked", external_id="", to_index=False),
    )
    world.add(
        "offer_predictions",
        prediction("ext-priced"),
        prediction("ext-priced", None),
        prediction("ext-priced too", 0.0),
        prediction("ext-unpriced", None),
        prediction("ext-unpriced", price_prediction=None),
        prediction(""),
    )
    assert collect_rows(
        world.run(stage_checks.landed_prediction_check), "outcome", "listings"
    ) == multiset(
        ("predicted", 2),
        ("no_price", 1),
        ("no_prediction", 1),
        ("no_external_id", 1),
        ("not_served", 1),
    )


def test_broken_prediction_link_reports_first_failure_reason(world):
    start = epoch_seconds(2024, 1, 1)
    world.add("offer_predictions", prediction("ext-fine", None))
    world.add(
        "serving_listings",
        document("", document_id="a", external_id=None),
        document("1", document_id="b", external_id="", price=None),
        document("1", document_id="c", price=Decimal(0)),
        document("1", document_id="d", created_at=start),
        document("fine"),
        document("2", created_at=start - 1),
        document("3", has_offer_prediction=None),
        document("4", listing_status=None),
    )
    assert collect_rows(
        world.run(prediction_checks.prediction_link_faults)
    ) == multiset(
        ("a", "", None, PRICE, "no_listing_id"),
        ("b", "1", "", None, "no_external_id"),
        ("c", "1", "ext-1", 0, "no_price"),
        ("d", "1", "ext-1", PRICE, "no_prediction"),
    )


def test_returns_most_recently_created_listings_with_predictions(world):
    start = epoch_seconds(2024, 1, 1)
    world.add(
        "serving_listings",
        document("a", document_id="a", created_at=start),
        document("a", created_at=start + 9, updated_at=0),
        document("b", created_at=start),
        document("c", document_id="c", created_at=start + 1),
        document("free", price=Decimal(0)),
        document(""),
        document("unclaimed", has_offer_prediction=False),
    )
    assert collect_rows(
        world.run(prediction_checks.newest_predicted_listings, count=2)
    ) == multiset(("ext-c", "c", start + 1, PRICE), ("ext-a", "a", start, PRICE))
