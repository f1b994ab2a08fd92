"""The composite listing key. Listing ids are not unique across providers, so it includes the provider."""

from pyspark.sql import Column, DataFrame

from plumbline.functions.text import non_empty

LISTING_KEY = ["provider", "listing_id"]


def has_listing_key() -> Column:
    """Return whether both listing key columns are non-empty; other rows are *keyless*."""
    return non_empty("provider") & non_empty("listing_id")


def filter_keyed_rows(df: DataFrame, id_column: str = "listing_id") -> DataFrame:
    """Rename ``id_column`` to ``listing_id`` and keep only rows with a complete listing key."""
    return df.withColumnRenamed(id_column, "listing_id").filter(has_listing_key())
