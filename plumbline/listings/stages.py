"""The expected output of each processing stage, derived from a listing's latest raw envelope.

Every function returns the listing key and only the columns that are validated for that stage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper, when

from plumbline.functions.text import collapse_spaces
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.places import canonicalize_city

# The envelope fields that the stages read.
STAGE_INPUT_COLUMNS = [
    "display_address",
    "city",
    "zip_code",
    "listing_price",
    "listing_status",
]


def build_expected_mapped(envelopes: DataFrame) -> DataFrame:
    """Return the expected mapper output. The mapper accepts every envelope and only renames fields."""
    return envelopes.select(
        *LISTING_KEY, "display_address", "city", "listing_price", "listing_status"
    )


def expected_normalized(envelopes: DataFrame, places: DataFrame) -> DataFrame:
    """Return the expected normalizer output for envelopes that passed the basic gate. Unmatched cities are unchanged."""
    valid_df = envelopes.filter(col("outcome") != "rejected_basic")
    return canonicalize_city(valid_df, places).select(
        *LISTING_KEY,
        collapse_spaces("display_address").alias("display_address"),
        when(col("has_city"), col("real_city")).otherwise(col("city")).alias("city"),
        "listing_price",
        upper("listing_status").alias("listing_status"),
    )


def expected_app(envelopes: DataFrame, places: DataFrame) -> DataFrame:
    """Return the expected application rows for envelopes that passed both gates, looking up county and area by city."""
    accepted_df = envelopes.filter(col("outcome") == "accepted")
    return canonicalize_city(accepted_df, places).select(
        *LISTING_KEY,
        collapse_spaces("display_address").alias("address1"),
        "zip_code",
        col("listing_price").alias("price"),
        col("real_county").alias("county"),
        "area_key",
    )
