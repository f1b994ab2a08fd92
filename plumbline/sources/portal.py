"""Parsers for CSV exports from a public listings portal, one file per region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, when

from plumbline.functions.logic import is_not_true, first_matching_label
from plumbline.functions.parsing import parse_integer
from plumbline.sources.pages import parse_csv_records, is_rejected

# The export's columns, in order.
PORTAL_FIELDS = [
    "listing_id",
    "source_name",
    "property_type",
    "address",
    "city",
    "zip_code",
    "days_on_market",
]

# Property types that the application does not support.
EXCLUDED_TYPES = ("land", "vacant land", "farm", "other")


def filter_portal_files(files: DataFrame) -> DataFrame:
    """Filter landed files to portal exports."""
    return files.filter(col("channel") == "portal")


def parse_portal_records(files: DataFrame) -> DataFrame:
    """Parse portal exports into one typed row per line, including rejected lines.

    ``outcome`` indicates whether a row is in scope: ``no_id``, ``excluded_type``, ``other_zip``
    (a ZIP code search also returns nearby homes) or ``kept``.
    """
    zip_matches_region = col("zip_code") == col("region_key")
    outcome = first_matching_label(
        {
            "no_id": col("listing_id").isNull(),
            "excluded_type": lower("property_type").isin(*EXCLUDED_TYPES),
            "other_zip": (col("region_type") == "zip_code")
            & is_not_true(zip_matches_region),
        },
        "kept",
    )
    return parse_csv_records(filter_portal_files(files), PORTAL_FIELDS).withColumns(
        {"days_on_market": parse_integer("days_on_market"), "outcome": outcome}
    )


def count_portal_records_per_file(files: DataFrame) -> DataFrame:
    """Return one row per export with ``page_fault`` and the ``received`` and ``rejected`` line counts."""
    is_data_row = col("record_no").isNotNull()
    return (
        parse_portal_records(files)
        .groupBy("file_path", "channel", "entity", "provider")
        .agg(
            F.max(when(~is_data_row, col("reject_reason"))).alias("page_fault"),
            count_if(~is_rejected()).alias("received"),
            count_if(is_rejected() & is_data_row).alias("rejected"),
        )
    )
