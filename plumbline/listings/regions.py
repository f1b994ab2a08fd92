"""Helpers for comparing portal and application listings by county, city or zip code.

Portal data has no provider codes, so listings are joined on region and listing id, without the
provider.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, lower, struct

from plumbline.functions.text import null_to_blank
from plumbline.listings.serving import is_in_regional_search, flatten_documents
from plumbline.operators.ranking import latest_per_key
from plumbline.operators.sets import flag_keys
from plumbline.sources.feeds import ARRIVAL_ORDER

REGION_KEY = ["region_type", "region_key"]
REGION_LISTING_KEY = [*REGION_KEY, "listing_id"]
REGION_SOURCE_KEY = [*REGION_KEY, "source_name"]

# Maps each region type to the document column that holds its key.
REGION_COLUMNS = {"county": "county", "city": "area_key", "zip_code": "zip_code"}


def filter_region(
    df: DataFrame, region_type: str | None = None, region_keys: Sequence[str] = ()
) -> DataFrame:
    """Filter rows by region type and region keys. Both filters are optional."""
    if region_type is not None:
        if region_type not in REGION_COLUMNS:
            raise ValueError(f"region_type must be one of {', '.join(REGION_COLUMNS)}")
        df = df.filter(col("region_type") == region_type)
    return df.filter(col("region_key").isin(*region_keys)) if region_keys else df


def get_latest_portal_rows(portal_df: DataFrame) -> DataFrame:
    """Return the latest in-scope row per region and listing id, by arrival, with ``source_name`` lowercased.

    Rows from files with no region type or key are dropped.
    """
    in_scope_df = portal_df.filter(col("outcome") == "kept").dropna(subset=REGION_KEY)
    latest_df = latest_per_key(in_scope_df, REGION_LISTING_KEY, ARRIVAL_ORDER)
    return latest_df.withColumn(
        "source_name", null_to_blank(lower("source_name"))
    ).drop("outcome")


def filter_home_types(
    portal_df: DataFrame, sources: Sequence[str], home_types: Sequence[str]
) -> DataFrame:
    """Restrict rows from ``sources`` to ``home_types``, ignoring case. Other sources are not filtered."""
    from_source = col("source_name").isin([source.lower() for source in sources])
    return portal_df.filter(
        ~from_source
        | lower("property_type").isin([name.lower() for name in home_types])
    )


def explode_documents_by_region(documents: DataFrame) -> DataFrame:
    """Flatten the documents visible in regional search and return one row per document and region."""
    regions = [
        struct(lit(region_type).alias("region_type"), col(key_col).alias("region_key"))
        for region_type, key_col in REGION_COLUMNS.items()
    ]
    return (
        flatten_documents(documents)
        .filter(is_in_regional_search())
        .select("*", inline(array(*regions)))
        .filter(col("region_key").isNotNull())
    )


def mark_found(portal_df: DataFrame, regional_documents: DataFrame) -> DataFrame:
    """Add a ``found`` flag to each portal row: true if a document has the same region and listing id."""
    return flag_keys(portal_df, regional_documents, REGION_LISTING_KEY, "found")
