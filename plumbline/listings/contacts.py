"""Enrich listings with agent and office contacts.

Contact keys can be heavily skewed by a placeholder agent or a large brokerage, so every join from
listings to contacts uses :func:`plumbline.operators.joins.lookup`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    format_string,
    lit,
    struct,
    when,
    year,
)

from plumbline.functions.logic import is_true
from plumbline.functions.text import (
    blank_to_null,
    first_non_empty,
    is_empty,
    null_to_blank,
)
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.providers import join_provider_settings
from plumbline.operators.joins import fits_broadcast, lookup, materialize_for_lookups
from plumbline.operators.ranking import earliest_per_key, latest_per_key

# Maps the contact fields of a served document to the fact columns that store them inline.
INLINE_CONTACTS = {
    "agent_name": "agentfullname",
    "agent_email": "agentemail",
    "agent_phone": "agentpreferredphone",
    "agent_license": "agentstatelicense",
    "office_name": "officename",
}

# Fact and mirror columns that identify a listing's agent and office.
FACT_CONTACTS = [*INLINE_CONTACTS.values(), "agentkeynumeric", "officekeynumeric"]
MIRROR_CONTACTS = ["listing_agent_id", "agent_name", "listing_office_id", "office_name"]

# The application stores these as '' when the warehouse value is null.
_NON_NULL_FIELDS = ("agent_email", "agent_phone", "office_name")

# Attribution required by providers. Format arguments: agent, office, listing year and provider.
ATTRIBUTION_TEMPLATE = (
    "\n\nListing provided courtesy of %s, %s"
    "\n\nProperty Information ©%s %s, Inc. All Rights reserved"
)


def filter_contacts(
    contacts: DataFrame, kind: str, active_only: bool = False
) -> DataFrame:
    """Return all contact versions of the given kind (agent or office), optionally only active ones."""
    versions = contacts.filter(col("kind") == kind)
    return versions.filter(col("is_active")) if active_only else versions


def join_agent_office(
    listings: DataFrame, contacts: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return the :data:`INLINE_CONTACTS` fields that each warehouse listing should be served with.

    Some providers store these inline in the fact row. For the others, they come from the latest
    active agent and office versions, and listings missing either contact are dropped.
    """
    is_inline = is_true("contacts_inline")
    enriched = base_listings = join_provider_settings(
        listings, providers, "contacts_inline"
    ).select(
        *LISTING_KEY,
        is_inline.alias("inline"),
        *[
            when(is_inline, col(source)).alias(name)
            for name, source in INLINE_CONTACTS.items()
        ],
        when(~is_inline, col("agentkeynumeric")).alias("agent_id"),
        when(~is_inline, col("officekeynumeric")).alias("office_id"),
    )
    columns_by_kind = {
        "agent": ["full_name", "email", "phone", "license_number"],
        "office": ["full_name"],
    }
    for kind, columns in columns_by_kind.items():
        versions = filter_contacts(contacts, kind, active_only=True)
        latest = latest_per_key(
            versions, ["provider", "contact_id"], ["mls_update_date"]
        ).select(
            "provider",
            col("contact_id").alias(f"{kind}_id"),
            struct(*columns).alias(kind),
        )
        enriched = lookup(
            enriched,
            latest,
            ["provider", f"{kind}_id"],
            spread_by=LISTING_KEY,
            keys_in=base_listings,
        )

    lookup_columns = [
        f"{kind}.{name}"
        for kind, columns in columns_by_kind.items()
        for name in columns
    ]
    return (
        enriched.filter(
            col("inline") | (col("agent").isNotNull() & col("office").isNotNull())
        )
        .select(
            *LISTING_KEY,
            *[
                coalesce(name, source).alias(name)
                for name, source in zip(INLINE_CONTACTS, lookup_columns)
            ],
        )
        .fillna("", list(_NON_NULL_FIELDS))
    )


def find_orphan_keys(records: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find ``agent_key`` values in feed records that match no active agent for their provider.

    ``listings`` counts the affected listings; ``known`` distinguishes inactive agents from missing ones.
    """
    join_keys = ["provider", "agent_key"]
    agents = (
        filter_contacts(contacts, "agent")
        .groupBy("provider", col("contact_id").alias("agent_key"))
        .agg(is_true(bool_or("is_active")).alias("active"))
    )
    return (
        records.filter(col("agent_key").isNotNull())
        .groupBy(*join_keys)
        .agg(count_distinct("listing_id").alias("listings"))
        .join(agents, join_keys, "left")
        .filter(~is_true("active"))
        .select(*join_keys, "listings", col("active").isNotNull().alias("known"))
    )


def enrich_contacts(listings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``agent`` and ``office`` structs to mirror listings; each is null when unmatched.

    Contacts are matched by id, falling back to name only if the listing has no contact id. Prepare
    ``listings`` with :func:`plumbline.operators.joins.materialize_for_lookups` first.
    """
    phone = first_non_empty("phone", "phone2", "phone3")
    agent_fields = {
        "email": col("email"),
        "phone": phone,
        "license": col("license_number"),
    }
    office_fields = {
        "email": null_to_blank(first_non_empty("email", "email2", "email3")),
        "phone": null_to_blank(phone),
    }
    fields_by_kind = {"agent": agent_fields, "office": office_fields}
    lookup_keys = {
        f"_{kind}": coalesce(*_build_lookup_keys(f"listing_{kind}_id", f"{kind}_name"))
        for kind in fields_by_kind
    }
    enriched = base_listings = listings.withColumns(lookup_keys)
    for kind, fields in fields_by_kind.items():
        contact_lookup = _build_contact_lookup(contacts, kind, fields)
        enriched = lookup(
            enriched,
            contact_lookup,
            ["provider", f"_{kind}"],
            spread_by=LISTING_KEY,
            keys_in=base_listings,
        )
    return enriched.drop(*lookup_keys)


def _build_lookup_keys(id_column: str, name_column: str) -> tuple[Column, Column]:
    """Prefix ids and names so they can share one key column and be matched in a single equi-join."""
    return concat(lit("id:"), blank_to_null(id_column)), concat(
        lit("name:"), blank_to_null(name_column)
    )


def _build_contact_lookup(
    contacts: DataFrame, kind: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Map each lookup key to its earliest contact version, breaking ties by smallest id."""
    keys = ["provider", f"_{kind}"]
    versions = filter_contacts(contacts, kind).select(
        "provider",
        explode(array(*_build_lookup_keys("contact_id", "full_name"))).alias(
            f"_{kind}"
        ),
        "mls_update_date",
        "contact_id",
        struct(
            "full_name", *[value.alias(name) for name, value in fields.items()]
        ).alias(kind),
    )
    return earliest_per_key(versions, keys, ["mls_update_date", "contact_id"]).select(
        *keys, kind
    )


def append_attribution(
    listings: DataFrame, contacts: DataFrame, providers: DataFrame
) -> DataFrame:
    """Build each mirror listing's ``full_description`` by appending the formatted :data:`ATTRIBUTION_TEMPLATE`.

    If no contact matches, the name on the listing is used. Listings with no agent id or name
    keep their description unchanged.
    """

    def resolve_contact_name(kind: str) -> Column:
        contact = col(kind)
        return when(contact.isNull(), col(f"{kind}_name")).otherwise(
            contact["full_name"]
        )

    format_args = [
        resolve_contact_name("agent"),
        resolve_contact_name("office"),
        year("list_date").cast("string"),
        "label",
    ]
    attribution = format_string(ATTRIBUTION_TEMPLATE, *map(null_to_blank, format_args))
    no_agent = is_empty("listing_agent_id") & is_empty("agent_name")
    full_description = when(no_agent, col("description")).otherwise(
        concat(null_to_blank("description"), attribution)
    )
    base_listings = materialize_for_lookups(
        listings.select(*LISTING_KEY, *MIRROR_CONTACTS, "list_date", "description"),
        contacts,
        providers,
    )
    if fits_broadcast(contacts):
        enriched = enrich_contacts(
            join_provider_settings(base_listings, providers, "label"), contacts
        )
    else:
        # Drop the long descriptions to avoid shuffling them in the agent and office joins.
        with_contacts = enrich_contacts(
            join_provider_settings(
                base_listings.drop("description"), providers, "label"
            ),
            contacts,
        )
        enriched = with_contacts.join(
            base_listings.select(*LISTING_KEY, "description"), LISTING_KEY
        )
    return enriched.select(*LISTING_KEY, full_description.alias("full_description"))
