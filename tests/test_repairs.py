"""Tests for missing-listing evidence extraction and the serving store repair feed."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from plumbline.plans.repairs import missing_listing_evidence, serving_repair_feed
from plumbline.sources.tables import read_table
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    collect_rows,
    settings,
    max_shuffled_rows,
)
from tests.world import (
    AS_OF,
    PRICE,
    World,
    document,
    fact,
    mirror_row,
    open_house,
    photo,
    stage_row,
    warehouse_event,
)


def test_evidence_contains_all_rows_for_missing_listings_only(world):
    world.add_healthy("served")
    world.add(
        "fact_listings",
        fact("1", listingkeynumeric=-1),
        fact("1", listingkeynumeric=-2, dw_update_time=AS_OF),
    )
    world.add(
        "fact_listings",
        fact("sharing", listingkeynumeric=-2),
        fact("no key", listingkeynumeric=None),
    )
    world.add(
        "mirror_properties",
        mirror_row("1"),
        mirror_row("1"),
        mirror_row("1", provider="elm"),
        mirror_row(""),
    )
    world.add("stage_records", stage_row("1", "mapped"), stage_row("1", "staging"))
    world.add(
        "dim_photos",
        photo(-1),
        photo(-2),
        photo(-2),
        photo(-2, mediaurl=None),
        photo(None),
    )
    world.add(
        "open_houses",
        warehouse_event(-2),
        warehouse_event(-2, provider="elm"),
        open_house("1"),
    )
    world.add("serving_listings", document("1", to_index=False))

    counts_df = world.run(missing_listing_evidence)
    assert counts_df.count() == 3 * 7
    shared_counts = [
        (listing_id, *counts)
        for listing_id in ("1", "sharing")
        for counts in (("photos", 3, 2), ("events", 1, 1))
    ]
    assert collect_rows(counts_df.filter("row_count > 0").drop("provider")) == multiset(
        *[
            ("1", "mirror", 2, 1),
            ("1", "stages", 2, 2),
            ("1", "warehouse", 2, 2),
            ("1", "serving", 1, 1),
        ],
        *[
            ("sharing", "warehouse", 1, 1),
            ("no key", "warehouse", 1, 1),
            *shared_counts,
        ],
    )
    mirror_df = read_table(world.spark, str(world.data_dir), "mirror_properties")
    extracted_df = world.output(missing_listing_evidence, "mirror").drop("listing_id")
    assert collect_rows(extracted_df) == collect_rows(
        mirror_df.filter("provider = 'oak' AND property_id = '1'")
    )


def test_requested_listings_are_looked_up_without_full_table_shuffle(world, written):
    world.add(
        "fact_listings", *(fact(str(i), listingkeynumeric=i) for i in range(2_000))
    )
    world.add("dim_photos", *(photo(i // 2) for i in range(4_000)))
    requested_keys = [("oak", str(i)) for i in range(20)] * 2 + [
        ("oak", ""),
        ("elm", "1"),
    ]
    listings_df = frame(
        world.spark, "provider string, listing_id string", requested_keys
    )
    with settings(world.spark, LARGE_SCALE_CONF):
        counts_df = world.run(missing_listing_evidence, listings=listings_df)
        assert (
            collect_rows(counts_df.groupBy().sum("row_count")) == multiset((60,))
            and counts_df.count() == 21 * 7
        )
        for column, min_rows in (("rawjson", 20), ("mediaurl", 40)):
            assert (
                min_rows
                <= sum(
                    max_shuffled_rows(df, column)
                    for df in written
                    if column in df.columns
                )
                < 2 * min_rows
            )


def test_repair_feed_emits_inserts_updates_and_deletes(world):
    world.add_healthy("fine")
    world.add(
        "fact_listings",
        fact("absent", listingkeynumeric=-1),
        fact("sold", house_status="Sold"),
    )
    world.add(
        "fact_listings",
        fact("repriced", listingprice=Decimal(1)),
        fact("unpriced", listingprice=None),
    )
    world.add("dim_photos", photo(-1), photo(-1), photo(-1, delivery_code=500))
    world.add(
        "serving_listings",
        document("fine", document_id="older copy", updated_at=1),
        document("absent", to_index=False),
        document("sold", document_id="stale"),
        document("repriced", document_id="dear", assets=[]),
        document("unpriced", price=None, assets=None),
        document(None, document_id="keyless", provider=None),
    )
    assert collect_rows(world.run(serving_repair_feed)) == multiset(
        ("oak", "absent", "", "insert", "ACTIVE", PRICE, 2, True),
        ("oak", "repriced", "dear", "update", "ACTIVE", 1, 0, True),
        ("oak", "fine", "older copy", "delete", None, None, None, True),
        ("oak", "sold", "stale", "delete", None, None, None, True),
        ("", "", "keyless", "delete", None, None, None, True),
    )
    verdict = world.verdict(serving_repair_feed)
    assert [verdict[name] for name in ("passed", "inserts", "updates", "deletes")] == [
        True,
        1,
        1,
        3,
    ]


def test_feed_over_limit_is_withheld_and_rerun_overwrites_only_selected_providers(
    world, monkeypatch
):
    def get_released_keys():
        return collect_rows(
            world.output(serving_repair_feed, "released"), "provider", "listing_id"
        )

    def simulate_outage(*_, **__):
        raise OSError("made-up outage")

    assert (
        world.run(serving_repair_feed).isEmpty()
        and not world.verdict(serving_repair_feed)["passed"]
    )
    world.add("fact_listings", fact("1"), fact("2"), fact("3", provider="elm"))
    assert collect_rows(
        world.run(serving_repair_feed, max_count=1), "released"
    ) == multiset((False,), (False,), (True,))
    assert collect_rows(world.output(serving_repair_feed, "summary")) == multiset(
        ("oak", 2, 0, 0, False), ("elm", 1, 0, 0, True)
    )
    assert (
        get_released_keys() == multiset(("elm", "3"))
        and not world.verdict(serving_repair_feed)["passed"]
    )

    world.choose(providers=["oak"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr("plumbline.run.Run.replace_chosen", simulate_outage)
        world.run(serving_repair_feed, max_count=2)
    assert get_released_keys() == multiset(("elm", "3"))
    for _ in range(2):
        world.run(serving_repair_feed, max_count=2)
        assert get_released_keys() == multiset(("oak", "1"), ("oak", "2"), ("elm", "3"))


def test_repair_feed_is_empty_after_applying_actions(world, samples, tmp_path):
    data_dir = samples / "sf0.01"
    documents = {
        row["document_id"]: row
        for row in pq.read_table(data_dir / "serving_listings.parquet").to_pylist()
    }
    repairs = serving_repair_feed(world.spark, str(data_dir)).collect()
    assert {repair.action for repair in repairs} == {"insert", "update", "delete"}
    for repair in repairs:
        documents.pop(repair.document_id, None)
        if repair.action != "delete":
            values = {
                "listing_status": repair.listing_status,
                "price": repair.price,
                "assets": [None] * repair.photo_count,
            }
            documents[repair.provider, repair.listing_id] = document(
                repair.listing_id, provider=repair.provider, **values
            )
    repaired_harness = World(world.spark, tmp_path / "repaired")
    repaired_harness.add("serving_listings", *documents.values())
    world.choose(
        tables={
            "serving_listings": str(
                repaired_harness.data_dir / "serving_listings.parquet"
            )
        }
    )
    assert serving_repair_feed(world.spark, str(data_dir), world.options).count() == 0
