"""Maintain a table of current listings by upserting the mirror's stream of versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from plumbline.listings.keys import LISTING_KEY, has_listing_key
from plumbline.listings.mirror import VERSION_ORDER
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.batches import BatchTable, UpsertTable
from plumbline.streaming.queries import run_queries

_COLUMNS = [*LISTING_KEY, "listing_status", "listing_price", "city", *VERSION_ORDER]


def stream_mirror_upsert(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Upsert each listing's latest status, price and city into ``listings``, and return that table.

    A newer version replaces the whole row. Stale and duplicate versions are ignored, however late they
    arrive. Rows without a listing ID are quarantined in ``keyless``.
    """
    run = Run(spark, data_dir, options, "stream_mirror_upsert")
    versions = (
        run.stream("mirror_properties", files_per_batch)
        .withColumnRenamed("property_id", "listing_id")
        .select(*_COLUMNS)
    )
    quarantine = BatchTable(spark, run.path("keyless"), versions.schema)
    listings = UpsertTable(
        spark,
        run.path("listings"),
        versions.schema,
        LISTING_KEY,
        VERSION_ORDER,
        compact_every,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write(batch_df.filter(~has_listing_key()), batch_id)
        listings.upsert(batch_df.filter(has_listing_key()), batch_id)

    run_queries(
        run, {"listings": versions.writeStream.foreachBatch(process_batch)}, every
    )
    return listings.read()
