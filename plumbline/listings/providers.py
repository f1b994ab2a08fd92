"""The provider catalogue: per-provider settings, aliases and house type mappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    concat_ws,
    explode,
    lit,
    lower,
    replace,
    struct,
    when,
)

from plumbline.functions.logic import ColumnOrName, first_matching_label
from plumbline.operators.joins import lookup

PROVIDER_IDENTITY_COLUMNS = ["provider", "provider_id", "market_name", "label"]
UNKNOWN_PROVIDER = "other"

# In order of precedence, since a raw type may be listed under several house types.
HOUSE_TYPES = ("other", "condo", "house", "multifamily", "townhouse")


def join_provider_settings(
    df: DataFrame, providers: DataFrame, *setting_cols: str
) -> DataFrame:
    """Add catalogue columns to each row; they are null for an unknown provider."""
    catalog = providers.select("provider", *setting_cols)
    return lookup(df, catalog, ["provider"], spread_by=["listing_id"])


def _folded(col: ColumnOrName) -> Column:
    return replace(lower(col), lit("_"))


def _explode_aliases(providers: DataFrame) -> DataFrame:
    names = explode(array_append("aliases", F.col("provider")))
    return providers.select(
        *PROVIDER_IDENTITY_COLUMNS, names.alias("alias")
    ).withColumn("alias", _folded("alias"))


def resolve_provider(df: DataFrame, providers: DataFrame, alias_col: str) -> DataFrame:
    """Look up the provider named in ``alias_col`` and add its :data:`PROVIDER_IDENTITY_COLUMNS`.

    Codes and aliases match regardless of case and underscores. If several providers match, the
    smallest code is used; if none does, ``provider`` is ``other``.
    """
    alias_lookup = (
        _explode_aliases(providers)
        .groupBy("alias")
        .agg(F.min(struct(*PROVIDER_IDENTITY_COLUMNS)).alias("owner"))
    )
    return (
        lookup(df.withColumn("alias", _folded(alias_col)), alias_lookup, ["alias"])
        .select(*df.columns, "owner.*")
        .fillna({"provider": UNKNOWN_PROVIDER})
    )


def find_ambiguous_aliases(providers: DataFrame) -> DataFrame:
    """Return one row per ``alias`` and ``provider`` for aliases that map to multiple providers."""
    provider_aliases = (
        _explode_aliases(providers).select("alias", "provider").distinct()
    )
    ambiguous_aliases = (
        provider_aliases.groupBy("alias").count().filter(F.col("count") > 1)
    )
    return provider_aliases.join(ambiguous_aliases, "alias", "left_semi")


def classify_house_type(
    listings: DataFrame, providers: DataFrame, raw_type: Column
) -> DataFrame:
    """Add ``house_type``, ``house_class`` and ``stage_key``, the listing's storage key in each stage.

    A type missing from the provider's mapping is left unchanged. The class is ``ri`` (residential
    income) for multifamily homes and ``re`` for all others.
    """
    lowercase_type = lower(raw_type)
    house_type = first_matching_label(
        {
            name: array_contains(F.col("house_types")[name], lowercase_type)
            for name in HOUSE_TYPES
        },
        raw_type,
    )
    return (
        join_provider_settings(listings, providers, "house_types")
        .withColumn("house_type", house_type)
        .withColumn(
            "house_class",
            when(F.col("house_type") == "multifamily", "ri").otherwise("re"),
        )
        .withColumn(
            "stage_key", concat_ws("/", "provider", "listing_id", "house_class")
        )
        .drop("house_types")
    )
