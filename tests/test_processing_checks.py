"""Tests for tracking, stage and prediction checks, with hand-computed expected results."""

from decimal import Decimal

from plumbline.listings.tracking import STAGES
from plumbline.plans import prediction_checks, stage_checks, tracking_checks
from tests.helpers import multiset, collect_rows
from tests.world import (
    NOON,
    prediction_curve,
    document,
    envelope,
    minutes,
    mirror_row,
    place,
    prediction,
    provider,
    raw_file,
    stage_row,
    tracking_row,
)


def test_unprocessed_tracking_rows_are_excluded_before_deduplication(world):
    null_fields = dict.fromkeys(
        ["is_app_primary", *(f"{stage}_timestamp" for stage in STAGES)]
    )
    world.add_catalog()
    world.add(
        "mirror_properties",
        *map(mirror_row, ["fine", "missing", "broken"]),
        mirror_row("lost", city="springvale"),
    )
    world.add(
        "metadata_tracking",
        tracking_row("fine"),
        *(
            tracking_row(listing_id, last_update_date=2**50, **null_fields)
            for listing_id in ("fine", "missing")
        ),
        *(
            tracking_row(listing_id, is_app_primary=None, enrichment_timestamp=None)
            for listing_id in ("broken", "lost")
        ),
    )
    job = tracking_checks.mirror_vs_tracking_audit
    assert collect_rows(
        world.run(job), "listing_id", "outcome", "null_marks"
    ) == multiset(
        ("missing", "missing", None),
        ("lost", "unknown_city", None),
        ("broken", "broken", "is_app_primary,enrichment_timestamp"),
    )
    assert collect_rows(world.run(job, start=NOON)) == multiset()
    assert (world.verdict(job)["checked"], world.verdict(job)["passed"]) == (0, False)


def test_stage_order_flags(world):
    world.add("mirror_properties", mirror_row("stale"))
    world.add(
        "metadata_tracking",
        tracking_row(
            "equal stamps",
            basic_filter_timestamp=NOON,
            enrichment_timestamp=NOON - minutes(9),
        ),
        tracking_row("swapped", normalizer_timestamp=NOON),
        tracking_row(
            "gaps",
            normalizer_timestamp=NOON,
            enrichment_timestamp=None,
            normalizer_version=None,
        ),
        tracking_row("stale", last_update_date=int(NOON.timestamp() * 1000)),
    )
    assert collect_rows(world.run(tracking_checks.stage_order_audit)) == multiset(
        ("oak", "swapped", False, True, False, False),
        ("oak", "gaps", True, False, True, False),
        ("oak", "stale", False, False, False, True),
    )


def test_landing_validation_applies_provider_specific_rules(world):
    elm_config = {
        "gates": [{"gate": "mark", "field": "pool"}],
        "field_map": [{"field": "pool", "own_name": "X_Pool"}],
    }
    world.add("providers", provider("oak"), provider("elm", **elm_config))
    records = [
        envelope("1", x_pool=False),
        envelope("2", zip_code="90001-1"),
        envelope("3", state="NV", listing_price=5),
    ]
    world.add(
        "landed_files", *(raw_file(*records, provider=code) for code in ("oak", "elm"))
    )
    world.add(
        "landed_files",
        raw_file({"data": None}, provider=None),
        raw_file(*records, file_path="a_TEST.json"),
    )
    job = stage_checks.landing_validation
    assert collect_rows(
        world.run(job), "provider", "listing_id", "outcome", "broken_fields"
    ) == multiset(
        ("oak", "1", "accepted", None),
        ("oak", "2", "rejected_mark", "zip_code"),
        ("oak", "3", "rejected_basic", "listing_price,state"),
        ("elm", "1", "accepted", None),
        *(("elm", listing_id, "rejected_mark", "pool") for listing_id in "23"),
        (None, None, "accepted", None),
    )
    assert (
        world.output(job, "records/disposition=decoded/outcome=accepted").count() == 3
    )


def test_stage_is_recomputed_from_latest_envelope_only(world):
    world.add_catalog()
    world.add("places", place(3, place_name="SPRINGVALE"))
    world.add(
        "landed_files",
        raw_file(
            envelope("rejected later"),
            envelope("tidied", listing_price=1),
            landed_at=NOON - minutes(1),
        ),
        raw_file(
            envelope("rejected later", state="NV"),
            envelope("tidied", display_address=" 1  Main St ", city="SPRINGVALE"),
            envelope(
                "repriced", listing_price="30000", zip_code="fails only the mark gate"
            ),
            envelope("lost"),
        ),
    )
    world.add(
        "stage_records",
        *(
            stage_row(listing_id, "normalized")
            for listing_id in ("tidied", "repriced", "extra")
        ),
    )
    assert collect_rows(world.run(stage_checks.normalized_stage_check)) == multiset(
        ("oak", "repriced", "listing_price", "30000.00", "500000.00"),
        ("oak", "lost", "missing", None, None),
    )
    assert not world.verdict(stage_checks.normalized_stage_check)["passed"]


def test_coverage_passes_at_threshold_and_fails_on_empty_input(world):
    job = prediction_checks.prediction_coverage
    assert collect_rows(world.run(job)) == multiset((0, 0, 0.0, False))
    world.add(
        "serving_listings",
        *(document(None, has_offer_prediction=n < 7 or None) for n in range(10)),
    )
    assert collect_rows(world.run(job)) == multiset((10, 7, 0.7, True))
    assert world.verdict(job)["passed"]
    world.run(job, threshold=0.71)
    assert not world.verdict(job)["passed"]


def test_prediction_ratio_bounds_are_inclusive_after_rounding(world):
    world.add(
        "serving_listings",
        document("1", price=Decimal(10_000)),
        document("free", price=Decimal(0)),
    )
    prices = [8_494.0, 8_496.0, 8_500.0, 11_500.0, 11_504.0, 11_506.0, None]
    world.add(
        "offer_predictions",
        *(prediction("ext-1", price) for price in prices),
        prediction("ext-free"),
    )
    assert collect_rows(
        world.run(prediction_checks.prediction_ratio_outliers), "ratio"
    ) == multiset((0.849,), (1.151,))

    job = prediction_checks.prediction_value_check
    assert collect_rows(world.run(job)) == multiset((7, 2, 0, 2 / 7, 0.0, False))
    assert collect_rows(world.output(job, "findings"), "fault") == multiset(
        ("ratio",), ("ratio",)
    )
    assert collect_rows(
        world.output(job, "broken_documents"), "listing_id", "fault"
    ) == multiset(("free", "no_price"))


def test_reports_both_curve_fault_types(world):
    curves = {
        "both": prediction_curve((1, 91), None, (1, 92), (2, 92), (0, 10)),
        "gaps": prediction_curve((None, 91), (5, None), (6, 92)),
        "empty": [],
        "null": None,
    }
    world.add(
        "offer_predictions",
        *(prediction(name, predictions=points) for name, points in curves.items()),
    )
    faults_df = world.run(prediction_checks.prediction_curve_faults).drop(
        "prediction_id"
    )
    assert collect_rows(faults_df) == multiset(("both", 2, 2, 3))
