"""Validate sketch estimates against exact results, and the price model against held-out listings."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from plumbline import Options, output_folder, read_verdict
from plumbline.listings.pricing import estimate_prices
from plumbline.listings.tracking import STAGES
from plumbline.operators.summaries import estimate_overlap
from plumbline.plans.populations import approx_store_overlap
from plumbline.plans.prediction_checks import asking_price_baseline
from plumbline.plans.tracking_checks import stage_latency_quantiles
from tests.helpers import multiset, collect_rows
from tests.world import AS_OF, NOON, document, fact, minutes, mirror_row, tracking_row


def test_small_overlaps_are_exact(world):
    assert collect_rows(world.run(approx_store_overlap)) == multiset(
        ("ALL", 0, 0, 0, 0)
    )
    world.add(
        "mirror_properties",
        *map(mirror_row, ["1", "1", "2", "", None]),
        mirror_row("1", provider="elm"),
    )
    world.add(
        "serving_listings", document("2"), document("3"), document("4", provider=None)
    )
    assert collect_rows(world.run(approx_store_overlap)) == multiset(
        ("oak", 2, 0, 2, 3), ("elm", 1, 0, 0, 1), ("ALL", 3, 0, 2, 4)
    )


def test_large_overlaps_are_within_tolerance_and_unaffected_by_duplicates(spark):
    def make_store(start, end, num_partitions):
        return spark.range(start, end, numPartitions=num_partitions).withColumn(
            "group", lit("g")
        )

    def collect_estimates(left_df, right_df):
        return collect_rows(
            estimate_overlap(
                {"left": left_df, "right": right_df}, "group", ["id"], "either"
            )
        )

    estimates = collect_estimates(
        make_store(0, 300_000, 1), make_store(200_000, 400_000, 1)
    )
    for _, *counts in estimates:
        assert counts == pytest.approx([300_000, 200_000, 400_000], rel=0.03)
    assert (
        collect_estimates(
            make_store(0, 300_000, 7).union(make_store(0, 90_000, 2)),
            make_store(200_000, 400_000, 3),
        )
        == estimates
    )


def test_latency_quantiles_are_within_one_percent_rank_error(world):
    rng = random.Random(2)
    exact_latencies = defaultdict(list)
    tracking_rows = []
    for listing_id in range(6_000):
        offsets = [0]
        for stage in STAGES[1:]:
            latency_minutes = int(rng.expovariate(1 / 900)) - 20
            offsets.append(offsets[-1] + latency_minutes)
            exact_latencies[stage] += (
                [60.0 * latency_minutes] if latency_minutes >= 0 else []
            )
        timestamps = {
            f"{stage}_timestamp": NOON + minutes(offset)
            for stage, offset in zip(STAGES, offsets, strict=True)
        }
        tracking_rows.append(tracking_row(str(listing_id), **timestamps))
    null_timestamps = dict.fromkeys(f"{stage}_timestamp" for stage in STAGES[::2])
    world.add(
        "metadata_tracking",
        *tracking_rows,
        tracking_row("0", last_update_date=None),
        tracking_row("gaps", **null_timestamps),
    )

    quantile_rows = world.run(stage_latency_quantiles).collect()
    assert {row.stage for row in quantile_rows} == set(exact_latencies)
    for row in quantile_rows:
        sorted_latencies = sorted(exact_latencies[row.stage])
        assert (row.measured, row.max_seconds) == (
            len(sorted_latencies),
            sorted_latencies[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = (
                math.ceil((quantile + rank_error) * len(sorted_latencies)) - 1
                for rank_error in (-0.01, 0.01)
            )
            assert sorted_latencies[low] <= estimate <= sorted_latencies[high]


def test_price_model_beats_median_baseline_on_held_out_listings(
    spark, samples, tmp_path
):
    predictions = asking_price_baseline(
        spark, str(samples / "sf0.01"), Options(output_dir=str(tmp_path))
    ).collect()
    median_price = median(
        float(row.listingprice) for row in predictions if not row.held_out
    )
    held_out = [row for row in predictions if row.held_out]
    model_error = median(
        abs(row.estimated_price / float(row.listingprice) - 1) for row in held_out
    )
    assert model_error <= 0.6 * median(
        abs(median_price / float(row.listingprice) - 1) for row in held_out
    )

    verdict = read_verdict(spark, str(tmp_path), "asking_price_baseline")
    assert verdict["passed"] and verdict["held_out_error"] == pytest.approx(
        model_error, rel=0.05
    )

    features_path, model_path = (
        output_folder(spark, str(tmp_path), "asking_price_baseline", name)
        for name in ("homes", "model")
    )
    rescored_df = estimate_prices(
        spark.read.parquet(features_path), PipelineModel.load(model_path)
    )
    assert collect_rows(rescored_df, "estimated_price") == multiset(
        *((row.estimated_price,) for row in predictions)
    )


def test_held_out_prices_do_not_leak_into_model_and_outliers_get_estimates(world):
    outliers = {
        "10": {
            "sqft": 2**31 - 1,
            "beds": -(2**31),
            "baths": float("nan"),
            "built": 2**31 - 1,
        },
        "15": {"sqft": 1, "baths": float("-inf"), "city": "Unseen", "zipcode": ""},
        "20": {"sqft": 900, "city": None},
    }
    world.add(
        "fact_listings",
        *(fact(listing_id, **features) for listing_id, features in outliers.items()),
    )
    assert set(
        collect_rows(world.run(asking_price_baseline), "held_out", "estimated_price")
    ) == {(True, 30_000.0)}

    world.add(
        "fact_listings",
        *(
            fact(f"{n}1", sqft=1_000 * n, listingprice=Decimal(300_000 * n))
            for n in range(1, 5)
        ),
    )
    before = dict(
        world.run(asking_price_baseline)
        .select("listing_id", "estimated_price")
        .collect()
    )
    assert len(before) == 7 and all(
        0 < estimate < math.inf for estimate in before.values()
    )

    price_update = {"listingprice": Decimal(9_000_000), "modificationtimestamp": AS_OF}
    world.add(
        "fact_listings",
        *(
            fact(listing_id, **features, **price_update)
            for listing_id, features in outliers.items()
        ),
    )
    after = dict(
        world.run(asking_price_baseline)
        .select("listing_id", "estimated_price")
        .collect()
    )
    assert after == pytest.approx(before)
