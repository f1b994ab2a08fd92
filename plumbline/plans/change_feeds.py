"""Jobs that build profiles and masked change feeds from provider records in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.listings.change_feed import (
    derive_change_feed,
    build_expected_rows,
    parse_stored_records,
)
from plumbline.operators.summaries import profile_categories
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.sinks import write_json_envelopes, write_json_lines

_PROFILES = {
    "status": ["mls_status"],
    "type_subtype": ["property_type", "subtype"],
    "subtype": ["subtype"],
}


def category_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Profile each provider's open listings by status, by subtype, and by type and subtype.

    ``first_id`` identifies a sample listing for each category that a change feed needs to cover.
    """
    run = Run(spark, data_dir, options, "category_profile")
    fields = {
        "mls_status": "MlsStatus",
        "property_type": "PropertyType",
        "subtype": "PropertySubType",
    }
    records = parse_stored_records(run.table("fact_listings"), fields).fillna(
        "", list(fields)
    )
    profile = profile_categories(records, ["provider"], _PROFILES, "listing_id")
    return profile.withColumnRenamed("members", "listings")


def change_feed_export(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Derive a masked insert and a closing update from one listing per provider and subtype.

    Writes the rows to ``changes``, and as ``{"value": [...]}`` pages under ``feeds``, partitioned by
    provider and change kind.
    """
    run = Run(spark, data_dir, options, "change_feed_export")
    changes = run.write(
        "changes", derive_change_feed(run.table("fact_listings"), run.as_of)
    )
    write_json_envelopes(
        changes, run.path("feeds"), ["provider", "change_kind"], "record_json"
    )
    return changes


def change_feed_expected(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the canonical rows expected after loading the inserts from :func:`change_feed_export`.

    Writes them to ``rows``, and as JSON Lines under ``expected``, partitioned by provider.
    """
    run = Run(spark, data_dir, options, "change_feed_expected")
    expected_rows = run.write(
        "rows", build_expected_rows(run.table("fact_listings"), run.as_of)
    )
    write_json_lines(expected_rows, run.path("expected"), ["provider"])
    return expected_rows
