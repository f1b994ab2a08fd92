"""Tests for listing population filters, using synthetic listings with hand-computed expected rows."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from plumbline.listings.mirror import ExtraRule
from plumbline.listings.tracking import STAGES
from plumbline.plans import change_feeds, populations, tracking_checks
from tests.helpers import multiset, collect_rows
from tests.world import (
    AS_OF,
    NOON,
    document,
    fact,
    mirror_row,
    place,
    provider,
    tracking_row,
)

MICROSECOND = timedelta(microseconds=1)


def test_tracking_states_count_latest_rows_and_include_zero_counts(world):
    null_timestamps = {f"{stage}_timestamp": None for stage in STAGES}
    world.add(
        "metadata_tracking",
        tracking_row("done"),
        tracking_row("reset", last_update_date=None),
        tracking_row("reset", is_app_primary=None, **null_timestamps),
        tracking_row("copy", is_app_primary=False, **null_timestamps),
        tracking_row(
            "typed", is_app_primary=None, duplicate_type="", **null_timestamps
        ),
        tracking_row(
            "mapped",
            is_app_primary=None,
            **null_timestamps | {"mapper_timestamp": NOON},
        ),
        tracking_row(""),
        tracking_row("idle", provider="elm", is_app_primary=None, **null_timestamps),
    )
    oak_counts = dict.fromkeys(STAGES, 1) | {
        "mapper": 2,
        "touched": 4,
        "primary": 1,
        "not_primary": 1,
    }
    assert collect_rows(world.run(tracking_checks.tracking_states)) == multiset(
        *(("oak", *state_count) for state_count in oak_counts.items()),
        *(("elm", state, 0) for state in oak_counts),
        ("oak", "not_primary_or_unknown", 4),
        ("elm", "not_primary_or_unknown", 1),
    )


def test_geocodes_must_be_complete_precise_and_in_an_enabled_city(world):
    world.add(
        "places",
        place(2, real_city="Later"),
        place(1),
        place(3, place_name="Shut", is_enabled=None),
    )
    valid = {
        "accuracy": "ROOFTOP",
        "county": "",
        "latitude": 1.0,
        "longitude": 2.0,
        "listingaddress": "10 Elm",
    }
    invalid_overrides = [
        *({name: None} for name in [*valid, "zipcode", "city"]),
        {"accuracy": "rooftop"},
        {"listingaddress": ""},
        {"listingaddress": "0 Elm"},
        {"city": "Shut"},
    ]
    world.add(
        "fact_listings",
        fact("good", **valid, zipcode=""),
        *(
            fact(str(i), **valid | override)
            for i, override in enumerate(invalid_overrides)
        ),
        fact("0", **valid, modificationtimestamp=None),
    )
    assert collect_rows(world.run(populations.geocode_quality)) == multiset(
        ("oak", "good", "10 Elm", "Springvale", "", 1.0, 2.0)
    )


def test_eligible_counts_use_exclusive_window_bounds(world):
    cutoff = AS_OF - timedelta(hours=5)
    midnight = AS_OF - timedelta(days=1)
    half_year_ago = datetime(2023, 8, 4, tzinfo=UTC)
    world.add_catalog(provider(), provider("silent"))
    world.add(
        "mirror_properties",
        mirror_row("at the cut-off", mls_update_date=cutoff, last_update_date=cutoff),
        mirror_row(
            "before it",
            mls_update_date=cutoff - MICROSECOND,
            last_update_date=cutoff - MICROSECOND,
            attributes=None,
        ),
        mirror_row(
            "at both starts", mls_update_date=midnight, last_update_date=half_year_ago
        ),
        mirror_row(
            "after them",
            mls_update_date=midnight + MICROSECOND,
            last_update_date=half_year_ago + MICROSECOND,
        ),
        mirror_row("never loaded", last_update_date=None),
        mirror_row("second list only", listing_status="New"),
        mirror_row("cheap", listing_price=Decimal("29999.99")),
        mirror_row("sold", listing_status="Sold"),
        mirror_row("sold", mls_update_date=midnight),
    )
    assert collect_rows(world.run(populations.eligible_counts)) == multiset(
        ("oak", 8, 7, 5, 4, 4, 3, 2), ("silent", *[0] * 7)
    )


EXTRA_RULE_CASES = {
    "agent": (
        ["99", "g.est"],
        "listing_agent_id",
        ["", "guest", "9 9"],
        [None, "A990", "xG.EST"],
    ),
    "type": (["homes"], "property_type", ["HOMES"], [None, "", "homes "]),
    "subtype": (["house"], "property_sub_type", ["HOUSE"], [None, "", "duplex"]),
    "exact_type": (
        ["House"],
        "property_sub_type",
        ["House", "", None],
        ["house", "Duplex"],
    ),
}


@pytest.mark.parametrize("kind", EXTRA_RULE_CASES)
def test_each_extra_rule_kind_flags_violations(world, kind):
    values, column, passing, failing = EXTRA_RULE_CASES[kind]
    world.add_catalog()
    listings = (
        mirror_row(repr(value), **{"property_type": "House", column: value})
        for value in passing + failing
    )
    world.add("mirror_properties", *listings)
    result_df = world.run(
        populations.eligibility_extra_rules, rules=[ExtraRule("oak", kind, values)]
    )
    assert collect_rows(result_df) == multiset(
        *(("oak", repr(value), None, True) for value in passing),
        *(("oak", repr(value), kind, False) for value in failing),
    )


def test_extra_rules_apply_only_to_eligible_listings_of_their_provider(world):
    world.add_catalog(provider(), provider("elm"))
    world.add(
        "mirror_properties",
        mirror_row("1"),
        mirror_row("1", listing_agent_id="fine", mls_update_date=None),
        mirror_row("1", provider="elm"),
        mirror_row("ineligible", listing_status="New"),
    )
    rules = [ExtraRule("oak", kind, ["x"]) for kind in reversed(EXTRA_RULE_CASES)]
    assert collect_rows(
        world.run(populations.eligibility_extra_rules, rules=rules)
    ) == multiset(
        ("oak", "1", "agent,type,subtype,exact_type", False), ("elm", "1", None, True)
    )
    with pytest.raises(ValueError, match="kind"):
        ExtraRule("oak", "colour", ["red"])


def test_reports_documents_with_duplicate_or_missing_keys(world):
    world.add(
        "serving_listings",
        document("1", document_id="a", updated_at=5),
        document(
            "1", document_id="b", updated_at=5, listing_status="MLS_SOLD", zip_code=None
        ),
        document("1", document_id="c", updated_at=None, listing_status=None),
        document("1 "),
        document("1", provider="elm"),
        document("1", provider=None),
        document(None),
        document(""),
    )
    assert collect_rows(world.run(populations.serving_key_multiplicity)) == multiset(
        ("oak", "1", "repeated", 3, 2, 1, "b"),
        ("", "1", "keyless", 1, 1, 1, None),
        ("oak", "", "keyless", 2, 1, 1, None),
    )


def test_open_listings_are_profiled_by_status_type_and_subtype(world):
    def make_fact(listing_id, record, **overrides):
        return fact(
            listing_id,
            rawjson=json.dumps({"ListingId": "x", "PropertyType": "Home"} | record),
            **overrides,
        )

    world.add(
        "fact_listings",
        make_fact("9", {"MlsStatus": "Active", "PropertySubType": "Flat"}),
        make_fact(
            "10",
            {"MlsStatus": "Active", "PropertySubType": "Flat", "PropertyType": None},
        ),
        make_fact("8", {"PropertySubType": "flat"}),
        make_fact("1", {}, status="Closed"),
        make_fact("2", {}, status=None),
        make_fact("3", {}, is_filter=None),
        make_fact("4", {"ListingId": ""}),
        fact("5", rawjson="{"),
        make_fact("5", {}, modificationtimestamp=None),
    )
    assert collect_rows(
        world.run(change_feeds.category_profile).drop("provider")
    ) == multiset(
        ("status", "Active", "ALL", "ALL", 2, "10"),
        ("status", "", "ALL", "ALL", 1, "8"),
        ("subtype", "ALL", "ALL", "Flat", 2, "10"),
        ("subtype", "ALL", "ALL", "flat", 1, "8"),
        ("type_subtype", "ALL", "Home", "Flat", 1, "9"),
        ("type_subtype", "ALL", "", "Flat", 1, "10"),
        ("type_subtype", "ALL", "Home", "flat", 1, "8"),
    )


def test_presence_matrix_counts_each_listing_once(world):
    world.add_catalog()
    world.add_healthy("9", "10")
    world.add(
        "mirror_properties",
        mirror_row("m"),
        mirror_row("w", listing_status="New"),
        mirror_row("none", state="NV"),
    )
    world.add(
        "fact_listings", fact("w"), fact("ws"), fact("m", house_status="Contingent")
    )
    world.add(
        "serving_listings",
        document("ws"),
        document("ws", to_index=False),
        document("m", to_delete=None),
    )
    assert collect_rows(
        world.run(populations.store_presence_matrix).drop("provider")
    ) == multiset(
        (True, True, True, 2, "10"),
        (True, False, False, 1, "m"),
        (False, True, False, 1, "w"),
        (False, True, True, 1, "ws"),
    )


def test_publishable_modes_apply_distinct_rules_and_reject_nulls(world):
    cases = {
        "blank zip": ({"zipcode": "", "house_status": "Pending"}, (True, True, True)),
        "contingent": ({"house_status": "Contingent"}, (False, True, True)),
        "closed": ({"status": "Closed"}, (True, True, False)),
        "no feed status": ({"status": None}, (True, True, False)),
        "sold": ({"house_status": "Sold"}, (False, False, True)),
        "no type": ({"housetype": None}, (False, False, True)),
        "unsupported": ({"housetype": "UNSUPPORTED"}, (False, False, True)),
        "hidden": ({"internetentirelistingdisplay": False}, (False, False, True)),
    }
    world.add(
        "fact_listings",
        *(fact(name, **overrides) for name, (overrides, _) in cases.items()),
    )
    world.add(
        "fact_listings",
        fact("undecided", is_duplicated=None),
        fact("filtered", is_filter=True),
    )
    assert collect_rows(world.run(populations.publishable_modes)) == multiset(
        *(("oak", name, *modes) for name, (_, modes) in cases.items())
    )


def test_returns_latest_live_listings_per_provider(world):
    world.add(
        "serving_listings",
        document("1", document_id="a", updated_at=7, assets=None),
        document("1", document_id="sold", updated_at=9, listing_status="MLS_SOLD"),
        document("2", document_id="b", updated_at=7, address1=None),
        document("2", document_id="older", updated_at=6),
        document("3", updated_at=None),
        document("own", listing_type="OWN"),
        document(""),
        document("1", document_id="e", updated_at=None, provider="elm"),
    )
    assert collect_rows(
        world.run(populations.newest_listings_per_provider, per_provider=2)
    ) == multiset(
        ("oak", "2", 1, "b", 7, 3),
        ("oak", "1", 2, "a", 7, 0),
        ("elm", "1", 1, "e", None, 3),
    )
