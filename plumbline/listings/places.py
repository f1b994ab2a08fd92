"""Geographic lookups for canonical city names, zip coverage and neighborhood polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from plumbline.functions.logic import first_matching_label, is_true
from plumbline.listings.keys import LISTING_KEY
from plumbline.operators.joins import lookup
from plumbline.operators.spatial import containing_polygons

CITY_COLUMNS = ["real_city", "real_county", "area_key"]

# The geo_level of the polygons that listings are assigned to.
NEIGHBORHOOD_LEVEL = 2


def canonicalize_city(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each listing's ``city`` in the city dictionary by exact match.

    Each name resolves to its enabled dictionary entry with the smallest ``place_id``. Adds
    ``has_city``, the entry's :data:`CITY_COLUMNS` and ``city_state``: enabled, disabled (present,
    but with no enabled entry) or unknown.
    """
    entry = F.min(when(col("is_enabled"), struct("place_id", *CITY_COLUMNS)))
    cities = (
        places.filter(col("kind") == "city")
        .groupBy(col("place_name").alias("city"))
        .agg(entry.alias("entry"))
        .select("city", col("entry").isNotNull().alias("has_city"), "entry.*")
        .drop("place_id")
    )
    city_state = first_matching_label(
        {"enabled": col("has_city"), "disabled": ~col("has_city")}, "unknown"
    )
    return lookup(listings, cities, ["city"], spread_by=LISTING_KEY).withColumns(
        {"city_state": city_state, "has_city": is_true("has_city")}
    )


def aggregate_service_flags(
    df: DataFrame, keys: list[str], flag_column: str, output_column: str
) -> DataFrame:
    """Aggregate an in-service flag by ``keys``: true if it is true for any row, otherwise false."""
    return df.groupBy(*keys).agg(is_true(bool_or(flag_column)).alias(output_column))


def get_zip_coverage(places: DataFrame) -> DataFrame:
    """Return ``zip_code`` and ``coverage_flag`` for every zip code in the coverage table."""
    zips = places.filter(col("kind") == "zip").withColumnRenamed(
        "place_name", "zip_code"
    )
    return aggregate_service_flags(zips, ["zip_code"], "is_enabled", "coverage_flag")


def assign_neighborhood(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Count the neighborhoods containing each listing and assign the one with the smallest ``place_id``."""
    polygons = places.filter(
        (col("kind") == "neighborhood") & (col("geo_level") == NEIGHBORHOOD_LEVEL)
    ).select(
        "place_id", col("place_name").alias("neighborhood"), col("geom").alias("ring")
    )
    points = listings.withColumnsRenamed({"longitude": "x", "latitude": "y"})
    return containing_polygons(points, polygons, LISTING_KEY, "place_id")
