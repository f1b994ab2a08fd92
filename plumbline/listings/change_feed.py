"""Generate masked change feeds from the provider records stored in the warehouse.

Replaying a masked feed through a test deployment covers every provider and subtype with
realistic records that cannot be mistaken for real listings.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from plumbline.functions.logic import ColumnOrName, column
from plumbline.functions.parsing import (
    STRICT_JSON_OPTIONS,
    quote_json_floats,
    parse_strict_json,
    parse_number,
    build_string_schema,
)
from plumbline.functions.records import (
    replace_fields,
    upsert_fields,
    deduplicate_map_keys,
)
from plumbline.functions.text import non_empty
from plumbline.functions.times import format_iso_timestamp
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.warehouse import get_latest_facts, publishing_modes
from plumbline.operators.joins import lookup_by_keys
from plumbline.operators.ranking import first_per_key
from plumbline.storage import ScratchSpace

# Prefix for masked ids, placeholder for street numbers, and the status set by update records.
ID_PREFIX = "Test"
MASKED_NUMBER = "0000"
CLOSING_STATUS = "Closed"

# Maps canonical column names to their source fields in the provider record.
CANONICAL_FIELDS = {
    "status": "MlsStatus",
    "standard_status": "StandardStatus",
    "housetype": "PropertyType",
    "state": "StateOrProvince",
    "county": "CountyOrParish",
    "city": "City",
    "street_direction": "StreetDirPrefix",
    "street_suffix": "StreetSuffix",
    "listingprice": "OriginalListPrice",
    "origin": "OriginatingSystemName",
    "expiration_date": "ExpirationDate",
}
_IDENTITY_FIELDS = {
    "own_id": "ListingId",
    "subtype": "PropertySubType",
    "address": "UnparsedAddress",
}

# Floats are encoded as strings prefixed with this Unicode noncharacter during edits, so 1500.0 stays 1500.0.
_FLOAT_MARKER = f"{chr(0xFDD0)}fraction "


def parse_stored_records(facts: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return open listings with their ``rawjson`` and the requested ``fields`` extracted as columns.

    Listings whose stored JSON is malformed or has no id are skipped. Fields are extracted before
    the latest row is selected, so the raw JSON is shuffled only if the caller reads it.
    """
    record_schema = build_string_schema(dict.fromkeys(["ListingId", *fields.values()]))
    record = when(
        publishing_modes()["still_open"], parse_strict_json("rawjson", record_schema)
    )
    return (
        get_latest_facts(facts.withColumn("record", record))
        .filter(non_empty("record.ListingId"))
        .select(
            *LISTING_KEY,
            "rawjson",
            *[col("record")[field].alias(name) for name, field in fields.items()],
        )
    )


def mask_address(address: ColumnOrName) -> Column:
    """Replace the first word of an address with zeros if the address contains any digit."""
    address = column(address)
    masked = regexp_replace(address, r"\A[^ ]*", MASKED_NUMBER)
    return when(address.rlike("[0-9]"), masked).otherwise(address)


def select_masked_samples(facts: DataFrame) -> DataFrame:
    """Select the stored record with the smallest id per provider and subtype, and mask its id and address.

    Only the subtype is extracted to select the samples; full records are then fetched for those keys.
    """
    candidates = parse_stored_records(facts, {"subtype": "PropertySubType"}).filter(
        non_empty("subtype")
    )
    samples = first_per_key(candidates, ["provider", "subtype"], ["listing_id"]).select(
        *LISTING_KEY
    )
    keys = ScratchSpace(facts.sparkSession, "representatives").materialize(
        samples.toDF("provider", "mlsid")
    )
    return parse_stored_records(
        lookup_by_keys(facts, keys), _IDENTITY_FIELDS | CANONICAL_FIELDS
    ).withColumns(
        {
            "listing_id": concat(lit(ID_PREFIX), "own_id"),
            "address": mask_address("address"),
        }
    )


def derive_change_feed(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Generate an insert and a closing update for each row of :func:`select_masked_samples`.

    ``record_json`` is the masked record with its timestamps set to ``as_of``. All other fields keep
    their values, types and nulls, and no fields are added to inserts.
    """
    timestamps = dict.fromkeys(
        ("ModificationTimestamp", "StatusChangeTimestamp"),
        lit(format_iso_timestamp(as_of)),
    )
    masked_fields = {"ListingId": col("listing_id"), "UnparsedAddress": col("address")}
    record = col("record")
    closed_status = lit(CLOSING_STATUS)

    def build_change(kind: str, status: Column, payload: Column) -> Column:
        return struct(
            lit(kind).alias("change_kind"),
            "listing_id",
            "address",
            status.alias("mls_status"),
            regexp_replace(
                to_json(payload), f'"{_FLOAT_MARKER}([-+.0-9eE]+)"', "$1"
            ).alias("record_json"),
        )

    changes = array(
        build_change("insert", col("status"), record),
        build_change(
            "update",
            closed_status,
            upsert_fields(record, timestamps | {"MlsStatus": closed_status}),
        ),
    )
    return (
        select_masked_samples(facts)
        .withColumn("rawjson", quote_json_floats("rawjson", _FLOAT_MARKER))
        .withColumn(
            "record", from_json("rawjson", "map<string, variant>", STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "record",
            replace_fields(deduplicate_map_keys(record), masked_fields | timestamps),
        )
        .select("provider", "subtype", inline(changes))
    )


def build_expected_rows(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Build the canonical rows expected after loading the inserts from :func:`derive_change_feed`."""
    return (
        select_masked_samples(facts)
        .withColumn("listingprice", parse_number("listingprice"))
        .select(
            "provider",
            "subtype",
            "listing_id",
            "address",
            concat("status", lit("_"), "subtype").alias("tag"),
            *CANONICAL_FIELDS,
            lit(format_iso_timestamp(as_of)).alias("changed_at"),
        )
    )
