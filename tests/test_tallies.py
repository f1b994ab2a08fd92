"""Tests that verdict counts are collected in the same pass that writes the findings."""

import pytest
from pyspark.sql.functions import col

from plumbline.catalog import JOBS
from plumbline.operators.tally import ObservedCounts
from plumbline.sources.tables import read_table
from tests.helpers import LARGE_SCALE_CONF, settings
from tests.world import document, fact, mirror_row, tracking_row

SOURCES = {
    "warehouse_vs_serving_listings": "fact_listings",
    "warehouse_vs_serving_photos": "fact_listings",
    "warehouse_vs_serving_open_houses": "fact_listings",
    "warehouse_vs_serving_contacts": "fact_listings",
    "serving_lead_trace": "serving_listings",
    "photo_spot_check": "serving_listings",
    "mirror_vs_tracking_audit": "mirror_properties",
    "primary_flag_check": "metadata_tracking",
    "stage_order_audit": "metadata_tracking",
}
UNMATCHED_ROW_FACTORIES = {
    "fact_listings": fact,
    "serving_listings": document,
    "mirror_properties": mirror_row,
    "metadata_tracking": tracking_row,
}


@pytest.mark.parametrize("name", SOURCES)
def test_check_reports_counts_from_a_single_source_scan(world, name):
    table = SOURCES[name]
    rows_read = world.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    world.add_catalog()
    world.add_healthy("1", "2", with_open_house=True)
    world.add(table, UNMATCHED_ROW_FACTORIES[table]("stray"))
    source_df = read_table(world.spark, str(world.data_dir), table)
    world.choose(tables={table: source_df.mapInArrow(count_rows, source_df.schema)})
    finding_count = world.run(JOBS[name]).count()
    verdict = world.verdict(JOBS[name])
    assert (verdict["checked"], verdict["findings"], verdict["passed"]) == (
        3,
        finding_count,
        finding_count == 0,
    )
    assert rows_read.value == 3


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_observed_counts_are_preserved_when_query_result_is_empty(spark, session):
    with settings(spark, session):
        observed = ObservedCounts(
            spark.range(10), only=col("id") > 0, even=col("id") % 2 == 0
        )
        empty_df = (
            observed.frame.filter("id * id = 50")
            .distinct()
            .join(spark.range(5).distinct(), "id")
        )
        empty_df.write.format("noop").mode("append").save()
        assert observed.counts == {"rows": 9, "even": 5}
