"""Parsers for raw listing envelopes: JSON arrays of ``{"data": {...}, "meta": {...}}``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    octet_length,
    struct,
    transform,
    try_element_at,
    when,
)

from plumbline.functions.logic import any_of
from plumbline.functions.parsing import (
    prevent_pushdown,
    parse_utc_timestamp,
    parse_number,
)
from plumbline.functions.records import get_field_names, get_field_value, array_length
from plumbline.functions.times import to_utc_date
from plumbline.operators.joins import lookup
from plumbline.operators.validation import validate_contract
from plumbline.sources.pages import (
    REJECTION_COLUMNS,
    parse_json_arrays,
    explode_page_records,
)
from plumbline.sources.provider_formats import ProviderFormats

# Maps standard column names to their source fields in the envelope.
ENVELOPE_FIELDS = {
    "listing_id": "property_id",
    "display_address": "display_address",
    "city": "city",
    "state": "state",
    "zip_code": "zip_code",
    "listing_price": "listing_price",
    "listing_status": "listing_status",
    "property_type": "property_type",
    "property_sub_type": "property_sub_type",
    "mls_update_date": "mls_update_date",
}
STANDARD_FIELDS = list(ENVELOPE_FIELDS.values())

# The validation gates in evaluation order, and the outcome of an envelope that passes both.
GATES = ("basic", "mark")
ACCEPTED = "accepted"

# A file is a test upload if it has at most this many bytes or its path contains one of these keywords.
TEST_UPLOAD_SIZE_THRESHOLD = 2000
TEST_UPLOAD_KEYWORDS = ("auto", "test")

_ENVELOPE_SCHEMA = "struct<data: map<string, string>, meta: struct<flow: string>>"


def is_raw_listing_file() -> Column:
    """Return whether a landed file contains listing envelopes."""
    return (col("channel") == "raw") & (col("entity") == "property")


def filter_raw_files(files: DataFrame) -> DataFrame:
    """Filter landed files to those that contain listing envelopes."""
    return files.filter(is_raw_listing_file())


def is_production_upload() -> Column:
    """Return whether a file is a production upload rather than a test, based on its ``size_bytes`` and path."""
    return (col("size_bytes") > TEST_UPLOAD_SIZE_THRESHOLD) & ~any_of(
        lower("file_path").contains(keyword) for keyword in TEST_UPLOAD_KEYWORDS
    )


def filter_production_raw_files(files: DataFrame) -> DataFrame:
    """Apply :func:`filter_raw_files`, add ``size_bytes`` and exclude test uploads."""
    return (
        filter_raw_files(files)
        .withColumn("size_bytes", octet_length("payload").cast("long"))
        .filter(is_production_upload())
    )


def count_envelopes_per_file(files: DataFrame) -> DataFrame:
    """Return one row per raw listing file with ``page_fault`` and the envelope count in ``received``."""
    parsed_df = parse_json_arrays(
        filter_raw_files(files), "struct<meta: struct<flow: string>>"
    )
    return parsed_df.withColumn("received", array_length("records")).drop("records")


def envelope_formats(gated: bool) -> ProviderFormats:
    """Return the provider catalog settings used to parse envelopes."""
    return ProviderFormats(STANDARD_FIELDS, fold_case=True, gated=gated)


def _extract_field_text(source_name: Column) -> Column:
    return get_field_value("record.data", "names", source_name)


def _parse_envelopes(files: DataFrame, providers: DataFrame, gated: bool) -> DataFrame:
    """Parse envelopes, attach their provider settings and add a string column for each standard field."""
    formats = envelope_formats(gated)
    files = filter_raw_files(files)
    return (
        explode_page_records(
            formats.attach(parse_json_arrays(files, _ENVELOPE_SCHEMA), files, providers)
        )
        .withColumn(
            "names", prevent_pushdown(get_field_names("record.data", fold_case=True))
        )
        .withColumns(
            {
                field: _extract_field_text(formats.own_name(field))
                for field in STANDARD_FIELDS
            }
        )
    )


def _with_outcome(
    envelopes: DataFrame, get_field_text: Callable[[Column], Column]
) -> DataFrame:
    outcome = coalesce(concat(lit("rejected_"), "rejected_by"), lit(ACCEPTED))
    validated_df = validate_contract(envelopes, GATES, col("gates"), get_field_text)
    return validated_df.withColumn("outcome", outcome).drop("gates", "rejected_by")


def cast_standard_fields() -> dict[str, Column]:
    """Return expressions that convert an envelope's string fields to typed standard columns, by column name."""
    return {name: col(field) for name, field in ENVELOPE_FIELDS.items()} | {
        "listing_price": parse_number("listing_price", "decimal(18,2)"),
        "mls_update_date": parse_utc_timestamp("mls_update_date"),
    }


def parse_envelope_records(
    files: DataFrame, providers: DataFrame, gated: bool = False
) -> DataFrame:
    """Return one typed row per envelope with standard column names, plus one row per unreadable file.

    Field names are case-insensitive. With ``gated``, envelopes are also validated against their provider's
    basic gate and then its mark gate. This adds ``broken_fields`` and ``outcome``, which is ``accepted``,
    ``rejected_basic`` or ``rejected_mark``, or null for an unreadable file.
    """
    envelopes, columns = (
        _parse_envelopes(files, providers, gated),
        cast_standard_fields(),
    )
    if gated:
        envelopes = _with_outcome(
            envelopes, lambda rule: _extract_field_text(rule["own_name"])
        )
        columns |= {
            name: when(col("record_no").isNotNull(), col(name))
            for name in ("outcome", "broken_fields")
        }
    return envelopes.select(
        "file_path",
        "record_no",
        "provider",
        "landed_at",
        to_utc_date("landed_at").alias("landed_day"),
        "record.meta.flow",
        *[expr.alias(name) for name, expr in columns.items()],
        *REJECTION_COLUMNS,
    )


def extract_envelope_texts(files: DataFrame, providers: DataFrame) -> DataFrame:
    """Like :func:`parse_envelope_records`, but skip casting and validation so that mappers can rewrite values first.

    The output has ``listing_id``, a string column for each of :data:`STANDARD_FIELDS`, and an ``other_fields`` map
    with the string values of any non-standard fields that the provider's gates validate.
    """
    nonstandard_rules = F.filter(
        "gates", lambda rule: ~rule["field"].isin(STANDARD_FIELDS)
    )
    entries = transform(
        nonstandard_rules,
        lambda rule: struct(rule["field"], _extract_field_text(rule["own_name"])),
    )
    return _parse_envelopes(files, providers, gated=True).select(
        "file_path",
        "record_no",
        "provider",
        "landed_at",
        col("property_id").alias("listing_id"),
        *STANDARD_FIELDS,
        map_from_entries(array_distinct(entries)).alias("other_fields"),
        *REJECTION_COLUMNS,
    )


def validate_envelope_texts(envelopes: DataFrame, providers: DataFrame) -> DataFrame:
    """Validate the current values of :func:`extract_envelope_texts` rows, adding ``outcome`` and ``broken_fields``."""
    standard_field_map = map_from_arrays(lit(STANDARD_FIELDS), array(*STANDARD_FIELDS))
    with_rules_df = lookup(
        envelopes,
        providers.select("provider", "gates"),
        ["provider"],
        spread_by=["listing_id"],
    )

    def get_field_text(rule: Column) -> Column:
        return coalesce(
            *(
                try_element_at(map_col, rule["field"])
                for map_col in ("_standard", "other_fields")
            )
        )

    return _with_outcome(
        with_rules_df.withColumn("_standard", prevent_pushdown(standard_field_map)),
        get_field_text,
    ).drop("_standard")
