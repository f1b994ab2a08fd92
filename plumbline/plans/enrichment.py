"""Jobs that enrich listings with canonical places, providers, contacts, types and schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.clock import format_local_timestamp
from plumbline.functions.text import null_to_blank
from plumbline.functions.times import date_to_epoch_millis
from plumbline.listings.contacts import (
    MIRROR_CONTACTS,
    append_attribution,
    enrich_contacts,
)
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.mirror import (
    get_latest_mirror,
    get_eligible_listings,
    subtype_or_type,
)
from plumbline.listings.open_houses import (
    collect_events,
    get_event_listing_keys,
    get_mirror_events,
    normalize_event_times,
    get_upcoming_events,
)
from plumbline.listings.places import (
    CITY_COLUMNS,
    assign_neighborhood,
    canonicalize_city,
)
from plumbline.listings.providers import (
    classify_house_type,
    resolve_provider,
    find_ambiguous_aliases,
)
from plumbline.listings.warehouse import get_latest_facts
from plumbline.operators.joins import materialize_for_lookups
from plumbline.operators.sets import distinct_rows, tagged_union
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.pages import filter_accepted
from plumbline.sources.portal import parse_portal_records


def city_canonicalization(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Map each listing's raw city name to a canonical city, county and area, or report why it is unresolved."""
    run = Run(spark, data_dir, options, "city_canonicalization")
    canonicalized = canonicalize_city(
        get_latest_mirror(run.table("mirror_properties")), run.table("places")
    )
    return canonicalized.select(
        *LISTING_KEY, "city", col("city_state").alias("outcome"), *CITY_COLUMNS
    )


def neighborhood_assignment(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Assign each warehouse listing to the neighborhood polygon that contains it.

    Points on a boundary are treated as outside. ``matches`` above 1 indicates overlapping polygons.
    """
    run = Run(spark, data_dir, options, "neighborhood_assignment")
    return assign_neighborhood(
        get_latest_facts(run.table("fact_listings")), run.table("places")
    )


def provider_alias_resolution(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Resolve every provider name variant in the portal and the mirror to a catalogue provider.

    Writes aliases shared by multiple providers to ``findings`` and fails if there are any.
    """
    run = Run(spark, data_dir, options, "provider_alias_resolution")
    providers = run.table("providers", all_providers=True)
    run.report(find_ambiguous_aliases(providers), providers, by=())
    portal = filter_accepted(
        parse_portal_records(run.table("landed_files", all_providers=True))
    )
    names_by_source = {
        "portal": portal.select(null_to_blank("source_name").alias("spelling")),
        "mirror": run.table("mirror_properties").select(
            null_to_blank("originatingsystemname").alias("spelling")
        ),
    }
    name_counts = distinct_rows(
        tagged_union(names_by_source, "seen_in"), ["seen_in", "spelling"], "row_count"
    )
    return resolve_provider(name_counts, providers, "spelling")


def contact_enrichment(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Add agent and office details to each listing, looked up by id, or by name if the id is missing."""
    run = Run(spark, data_dir, options, "contact_enrichment")
    listings = get_latest_mirror(run.table("mirror_properties")).select(
        *LISTING_KEY, *MIRROR_CONTACTS
    )
    enriched = enrich_contacts(
        materialize_for_lookups(listings, run.table("contacts")), run.table("contacts")
    )
    return enriched.select(
        *LISTING_KEY,
        *[
            col(contact_type)[field].alias(f"{contact_type}_{field}")
            for contact_type in ("agent", "office")
            for field in enriched.schema[contact_type].dataType.names
        ],
    )


def description_attribution(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Append the courtesy and copyright notice that providers require to each description."""
    run = Run(spark, data_dir, options, "description_attribution")
    listings = get_latest_mirror(run.table("mirror_properties"))
    return append_attribution(listings, run.table("contacts"), run.table("providers"))


def house_type_classes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify each listing's house type by its provider's vocabulary and build its stage key."""
    run = Run(spark, data_dir, options, "house_type_classes")
    listings = get_latest_mirror(run.table("mirror_properties"))
    classified = classify_house_type(
        listings, run.table("providers"), subtype_or_type()
    )
    return classified.select(*LISTING_KEY, "house_type", "house_class", "stage_key")


def upcoming_open_houses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Collect the distinct upcoming open houses for each eligible listing, sorted by start time."""
    run = Run(spark, data_dir, options, "upcoming_open_houses")
    listings = get_eligible_listings(
        run.table("mirror_properties"), run.table("providers"), "v2"
    )
    events = get_upcoming_events(run.table("open_houses"), run.as_of)
    return collect_events(events, run.materialize(get_event_listing_keys(listings)))


def open_house_time_labels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Normalize the date and time strings of each mirror open house into comparable dates and labels."""
    run = Run(spark, data_dir, options, "open_house_time_labels")
    return normalize_event_times(get_mirror_events(run.table("open_houses"))).select(
        "provider",
        "mlnumber",
        format_local_timestamp("starts_at").alias("start_minute"),
        format_local_timestamp("ends_at").alias("end_minute"),
        "event_day",
        date_to_epoch_millis("event_day").alias("day_epoch_ms"),
        "time_label",
    )
