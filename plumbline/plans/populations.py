"""Select and count each store's listings using the same inclusion rules as the checks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from plumbline.functions.logic import all_matching_labels
from plumbline.functions.text import null_to_blank
from plumbline.functions.times import in_window
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.market import MIN_PRICE
from plumbline.listings.mirror import (
    SETTLING_TIME,
    ExtraRule,
    find_extra_rule_violations,
    classify_city_name,
    get_latest_mirror,
    get_eligible_listings,
    evaluate_eligibility,
)
from plumbline.listings.places import canonicalize_city
from plumbline.listings.serving import (
    RECENCY_ORDER,
    document_filters,
    is_indexed,
    get_latest_n_per_provider,
    flatten_documents,
)
from plumbline.listings.warehouse import (
    get_latest_facts,
    filter_publishable,
    has_precise_geocode,
    publishing_modes,
)
from plumbline.operators.joins import lookup
from plumbline.operators.sets import flag_key_presence
from plumbline.operators.summaries import (
    count_where,
    estimate_overlap,
    reindex_counts,
    key_multiplicity,
)
from plumbline.run import DEFAULT_OPTIONS, Options, Run

# Maps each incremental flow to its watermark column.
_DATED_FLOWS = {"UPDATED": "mls_update_date", "MISSED": "last_update_date"}
FLOWS = (*_DATED_FLOWS, "ON_MARKET", "OFF_MARKET")


def mirror_eligibility(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each mirror listing's first failed rule and its eligibility under the v1 and v2 status lists."""
    run = Run(spark, data_dir, options, "mirror_eligibility")
    evaluated_df = evaluate_eligibility(
        run.table("mirror_properties"), run.table("providers")
    )
    return evaluated_df.select(
        *LISTING_KEY, "failed_rule", "eligible_v1", "eligible_v2"
    )


def eligibility_extra_rules(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    rules: Sequence[ExtraRule],
) -> DataFrame:
    """Evaluate each eligible mirror listing against the supplied provider-specific ``rules``.

    ``broken_rules`` lists each kind of rule violated: agent, type, subtype or exact_type. If a provider has
    no rules, all its listings remain eligible. The command-line rule format is ``provider:kind:value|value``.
    """
    run = Run(spark, data_dir, options, "eligibility_extra_rules")
    evaluated_df = run.table("mirror_properties").withColumn(
        "broken_rules", find_extra_rule_violations(rules)
    )
    return get_eligible_listings(evaluated_df, run.table("providers"), "v1").select(
        *LISTING_KEY,
        "broken_rules",
        col("broken_rules").isNull().alias("still_eligible"),
    )


def eligible_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each provider's mirror listings by status, eligibility, attribute presence and time window.

    The windows count eligible listings and end five hours before the as-of time.
    """
    run = Run(spark, data_dir, options, "eligible_counts")
    cutoff = run.as_of - SETTLING_TIME
    is_eligible = col("eligible_v1")
    yesterday, half_year_ago = (run.as_of - timedelta(days=days) for days in (1, 180))
    counts_df = count_where(
        evaluate_eligibility(run.table("mirror_properties"), run.table("providers")),
        ["provider"],
        {
            "listings": lit(True),
            "on_market": col("on_market_v2"),
            "eligible": is_eligible,
            "with_attributes": is_eligible & col("has_attributes"),
            "settled": is_eligible & in_window("mls_update_date", end=cutoff),
            "last_day": is_eligible & in_window("mls_update_date", yesterday, cutoff),
            "last_180_days": is_eligible
            & in_window("last_update_date", half_year_ago, cutoff),
        },
    )
    return reindex_counts(run.roster(), counts_df, "provider")


def city_hygiene(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count listings above the minimum price by provider and city, and validate each city name."""
    run = Run(spark, data_dir, options, "city_hygiene")
    return (
        get_latest_mirror(run.table("mirror_properties"))
        .filter(col("listing_price") > MIN_PRICE)
        .groupBy("provider", null_to_blank("city").alias("city"))
        .agg(count("*").alias("listings"))
        .withColumn("verdict", classify_city_name("city"))
    )


def extraction_flows(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    flows: Sequence[str] = FLOWS,
) -> DataFrame:
    """Select the mirror listings that each flow in ``flows`` must extract next.

    UPDATED and MISSED resume from per-provider high watermarks: the latest change time and the latest load
    time in the mapped stage, respectively. The watermarks are written to ``marks``. ON_MARKET and OFF_MARKET
    split all listings by status.
    """
    if not flows or not set(flows) <= set(FLOWS):
        raise ValueError(f"flows must be among {', '.join(FLOWS)}")
    run = Run(spark, data_dir, options, "extraction_flows")
    watermarks_df = run.write(
        "marks",
        run.table("stage_records")
        .filter(col("stage") == "mapped")
        .groupBy("provider")
        .agg(
            *[
                F.max(date_col).alias(f"{date_col}_mark")
                for date_col in _DATED_FLOWS.values()
            ]
        ),
    )
    flow_filters = {
        flow: coalesce(
            col(date_col) > col(f"{date_col}_mark"), col(date_col).isNotNull()
        )
        for flow, date_col in _DATED_FLOWS.items()
    } | {"ON_MARKET": col("on_market_v2"), "OFF_MARKET": ~col("on_market_v2")}
    listings_df = evaluate_eligibility(
        run.table("mirror_properties"), run.table("providers")
    )
    return (
        lookup(listings_df, watermarks_df, ["provider"], spread_by=LISTING_KEY)
        .select(
            explode(
                all_matching_labels({flow: flow_filters[flow] for flow in flows})
            ).alias("flow"),
            *LISTING_KEY,
        )
        .withColumn(
            "priority", when(col("flow") == "OFF_MARKET", "LOW").otherwise("HIGH")
        )
    )


def publishable_modes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the warehouse listings that should be served under any of the three publishing modes."""
    run = Run(spark, data_dir, options, "publishable_modes")
    mode_cols = list(publishing_modes())
    return (
        get_latest_facts(run.table("fact_listings"))
        .select(*LISTING_KEY, *mode_cols)
        .filter(greatest(*mode_cols))
    )


def geocode_quality(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Select the listings with a complete, rooftop-accurate geocode in an enabled city."""
    run = Run(spark, data_dir, options, "geocode_quality")
    geocoded_df = get_latest_facts(run.table("fact_listings")).filter(
        has_precise_geocode()
    )
    return (
        canonicalize_city(geocoded_df, run.table("places"))
        .filter(col("has_city"))
        .select(
            *LISTING_KEY,
            "listingaddress",
            "real_city",
            "zipcode",
            "latitude",
            "longitude",
        )
    )


def serving_modes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each provider's documents under every definition of live or off-market."""
    run = Run(spark, data_dir, options, "serving_modes")
    documents_df = flatten_documents(run.table("serving_listings")).fillna(
        {"provider": ""}
    )
    return count_where(
        documents_df,
        ["provider"],
        {"documents": lit(True)} | document_filters(run.as_of),
    )


def serving_key_multiplicity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find documents with a missing id or a duplicate listing key, and identify the latest duplicate to keep.

    ``statuses`` and ``zips`` are distinct counts that show whether the duplicates conflict.
    """
    run = Run(spark, data_dir, options, "serving_key_multiplicity")
    aggregations = {
        "statuses": count_distinct("listing_status"),
        "zips": count_distinct("zip_code"),
        "newest": F.max(struct(*RECENCY_ORDER))["document_id"],
    }
    documents_df = flatten_documents(run.table("serving_listings"))
    return key_multiplicity(documents_df, LISTING_KEY, aggregations).select(
        *LISTING_KEY,
        "problem",
        col("rows").alias("documents"),
        "statuses",
        "zips",
        when(col("problem") == "repeated", col("newest")).alias("keep_document_id"),
    )


def newest_listings_per_provider(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    per_provider: int = 500,
) -> DataFrame:
    """Select each provider's most recently updated live listings for spot checks."""
    run = Run(spark, data_dir, options, "newest_listings_per_provider")
    latest_df = get_latest_n_per_provider(run.table("serving_listings"), per_provider)
    return latest_df.select(
        *LISTING_KEY, "recency_rank", "document_id", "updated_at", "photo_count"
    )


def store_presence_matrix(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count listings by the combination of stores (mirror, warehouse, serving) in which they are live.

    Each listing is counted in exactly one row, so any intersection or difference of the stores is a sum of rows.
    """
    run = Run(spark, data_dir, options, "store_presence_matrix")
    stores = {
        "in_mirror": get_eligible_listings(
            run.table("mirror_properties"), run.table("providers"), "v1"
        ),
        "in_warehouse": filter_publishable(run.table("fact_listings")),
        "in_serving": filter_keyed_rows(
            flatten_documents(run.table("serving_listings"))
        ).filter(is_indexed()),
    }
    return (
        flag_key_presence(stores, LISTING_KEY)
        .groupBy("provider", *stores)
        .agg(count("*").alias("listings"), F.min("listing_id").alias("first_id"))
    )


def approx_store_overlap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the distinct listing count of each store and of their union, without shuffling listing keys."""
    run = Run(spark, data_dir, options, "approx_store_overlap")
    stores = {
        "mirror_listings": filter_keyed_rows(
            run.table("mirror_properties"), "property_id"
        ),
        "warehouse_listings": filter_keyed_rows(run.table("fact_listings"), "mlsid"),
        "serving_listings": filter_keyed_rows(
            flatten_documents(run.table("serving_listings"))
        ),
    }
    return estimate_overlap(stores, "provider", LISTING_KEY, "any_listings")
