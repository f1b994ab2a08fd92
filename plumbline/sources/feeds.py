"""Parsers that turn the paginated JSON and XML feeds in the landing table into typed records.

Every parser follows the conventions of :mod:`plumbline.sources.pages`: its output includes
rejected rows, which the caller is expected to quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    when,
)

from plumbline.functions.logic import is_true
from plumbline.functions.parsing import (
    prevent_pushdown,
    parse_utc_timestamp,
    parse_number,
    parse_integer,
    build_string_schema,
)
from plumbline.functions.records import get_field_names, get_field_value, array_length
from plumbline.functions.text import blank_to_null
from plumbline.operators.sets import union_feeds
from plumbline.sources.pages import (
    REJECTION_COLUMNS,
    parse_json_pages,
    explode_page_records,
    require_min_fields,
    width_of_header,
    xml_pages,
)
from plumbline.sources.provider_formats import ProviderFormats

# Columns that identify a record's source. The last three also define arrival order.
LINEAGE_COLUMNS = ["provider", "feed_class", "landed_at", "file_path", "record_no"]
ARRIVAL_ORDER = ["landed_at", "file_path", "record_no"]

# Mappings from standard column names to source feed fields. The order of the listing and agent
# fields must match their positions in the XML rows.
LISTING_FIELDS = {
    "living_area": "LivingArea",
    "lot_size": "LotSizeSquareFeet",
    "address": "UnparsedAddress",
    "price": "ListPrice",
    "city": "City",
    "listing_id": "ListingId",
    "declared_photos": "PhotosCount",
    "state": "StateOrProvince",
    "status": "StandardStatus",
    "house_type": "HouseType",
    "modified_at": "ModificationTimestamp",
    "zip_code": "PostalCode",
    "agent_key": "ListAgentKeyNumeric",
}
JSON_ONLY_FIELDS = {
    "property_type": "PropertyType",
    "origin": "OriginatingSystemName",
    "preferred_agent_key": "ListingAgentKeyNumeric",
}
AGENT_FIELDS = {
    "full_name": "ListAgentFullName",
    "email": "ListAgentEmail",
    "phone": "ListAgentPreferredPhone",
    "license_number": "ListAgentStateLicense",
    "office_name": "ListOfficeName",
}
OPEN_HOUSE_FIELDS = {
    "event_key": "OpenHouseKey",
    "listing_id": "ListingId",
    "starts_at": "OpenHouseStartTime",
    "ends_at": "OpenHouseEndTime",
}
OPEN_HOUSE_FORMATS = ProviderFormats(OPEN_HOUSE_FIELDS.values())
MEDIA_FIELDS = {"listing_id": "ListingId", "media_key": "MediaKey"}
HISTORY_FIELDS = {
    "county": "County",
    "address_number": "AddressNumber",
    "listing_id": "ListingId",
    "city": "City",
    "status": "Status",
    "updated_at": "UpdateDate",
    "price": "AskingPrice",
    "origin": "Origin",
}

# Income-class rows start with this many unit area fields instead of a single living area.
INCOME_UNITS = 4


def filter_feed_files(files: DataFrame, *entities: str) -> DataFrame:
    """Filter landed files to feed pages, optionally only those of the given entities."""
    pages = files.filter(col("channel") == "feed")
    return pages.filter(col("entity").isin(*entities)) if entities else pages


def is_income() -> Column:
    """Return whether a page or record belongs to the income class; a null class means residential."""
    return is_true(col("feed_class") == "income")


def _is_json() -> Column:
    return col("file_format") == "json"


def _field_at(position: Column | int, array_col: str = "record") -> Column:
    return get(array_col, position)


def _select_typed_columns(
    records: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    aliased_columns = [expr.alias(name) for name, expr in columns.items()]
    return records.select(*LINEAGE_COLUMNS, *aliased_columns, *REJECTION_COLUMNS)


def _expected_listing_field_count() -> Column:
    return len(LISTING_FIELDS) + when(is_income(), INCOME_UNITS - 1).otherwise(0)


def parse_json_listings(files: DataFrame) -> DataFrame:
    """Parse listing records from JSON pages.

    ``photo_count`` is the length of the media list if it is non-empty, falling back to the declared count and
    then to 0. ``agent_key`` is the first non-null of the two agent fields; a blank result is converted to null.
    """
    fields = LISTING_FIELDS | JSON_ONLY_FIELDS
    pages = parse_json_pages(
        filter_feed_files(files, "property").filter(_is_json()),
        build_string_schema(fields.values(), "Media: array<struct<>>"),
    )
    raw_columns = {name: col("record")[field] for name, field in fields.items()}
    agent_key = coalesce(
        raw_columns.pop("preferred_agent_key"), raw_columns["agent_key"]
    )
    media_count = array_length("record.Media")
    declared_photos = parse_integer(raw_columns["declared_photos"])
    return _select_typed_columns(
        explode_page_records(pages),
        raw_columns
        | {
            name: parse_number(raw_columns[name])
            for name in ("living_area", "lot_size", "price")
        }
        | {
            "declared_photos": declared_photos,
            "modified_at": parse_utc_timestamp(raw_columns["modified_at"]),
            "agent_key": blank_to_null(agent_key),
            "photo_count": coalesce(
                when(media_count > 0, media_count), declared_photos, lit(0)
            ),
            "declared_total": col("declared_total"),
            "file_format": col("file_format"),
        },
    )


def parse_xml_listings(files: DataFrame) -> DataFrame:
    """Parse listing records from XML pages by field position.

    For income-class rows, the living area is the sum of the unit areas. Empty areas count as 0, and the
    sum is null if any area is non-numeric.
    """
    pages = xml_pages(filter_feed_files(files, "property").filter(~_is_json()))
    aligned_fields = F.slice(
        "record", when(is_income(), INCOME_UNITS).otherwise(1), len(LISTING_FIELDS)
    )
    raw_columns = {
        name: _field_at(index, "aligned") for index, name in enumerate(LISTING_FIELDS)
    }
    total_unit_area = sum(
        parse_number(coalesce(_field_at(index), lit("0")))
        for index in range(INCOME_UNITS)
    )
    declared_photos = parse_integer(raw_columns["declared_photos"])
    return _select_typed_columns(
        explode_page_records(
            pages, require_min_fields(_expected_listing_field_count())
        ).withColumn("aligned", prevent_pushdown(aligned_fields)),
        raw_columns
        | {
            "living_area": when(is_income(), total_unit_area).otherwise(
                parse_number(raw_columns["living_area"])
            ),
            "lot_size": parse_number(raw_columns["lot_size"]),
            "price": parse_number(raw_columns["price"]),
            "declared_photos": declared_photos,
            "modified_at": parse_utc_timestamp(raw_columns["modified_at"]),
            "photo_count": coalesce(declared_photos, lit(0)),
            "declared_total": col("declared_total"),
            "file_format": col("file_format"),
        },
    )


def listing_records(files: DataFrame) -> DataFrame:
    """Parse listing records from JSON and XML pages. JSON-only fields are null for XML records."""
    return union_feeds([parse_json_listings(files), parse_xml_listings(files)])


def agent_records(files: DataFrame) -> DataFrame:
    """Parse agent records from JSON and XML pages, converting empty strings to null."""
    pages = filter_feed_files(files, "agent")
    json_records = explode_page_records(
        parse_json_pages(
            pages.filter(_is_json()), build_string_schema(AGENT_FIELDS.values())
        )
    )
    xml_records = explode_page_records(
        xml_pages(pages.filter(~_is_json())), require_min_fields(len(AGENT_FIELDS))
    )
    json_columns = {
        name: blank_to_null(col("record")[field])
        for name, field in AGENT_FIELDS.items()
    }
    xml_columns = {name: _field_at(index) for index, name in enumerate(AGENT_FIELDS)}
    return _select_typed_columns(json_records, json_columns).unionByName(
        _select_typed_columns(xml_records, xml_columns)
    )


def _parse_records_by_header(
    pages: DataFrame, field_mapping: Mapping[str, Column | str]
) -> DataFrame:
    """Extract fields from XML rows by header name, resolving their positions once per page."""
    positions = [
        array_position("header", source_name).cast("int") - 1
        for source_name in field_mapping.values()
    ]
    columns = {
        name: _field_at(get("places", index))
        for index, name in enumerate(field_mapping)
    }
    return _select_typed_columns(
        explode_page_records(
            pages.withColumn("places", array(*positions)), width_of_header
        ),
        columns,
    )


def parse_open_house_records(files: DataFrame, providers: DataFrame) -> DataFrame:
    """Parse open-house records from JSON and XML pages using provider-specific field names."""
    json_files, xml_files = (
        filter_feed_files(files, "open_house").filter(condition)
        for condition in (_is_json(), ~_is_json())
    )
    field_mapping = {
        name: OPEN_HOUSE_FORMATS.own_name(field)
        for name, field in OPEN_HOUSE_FIELDS.items()
    }
    json_records = _select_typed_columns(
        explode_page_records(
            OPEN_HOUSE_FORMATS.attach(
                parse_json_pages(json_files, "map<string, string>"),
                json_files,
                providers,
            )
        ),
        {
            name: get_field_value("record", get_field_names("record"), source_name)
            for name, source_name in field_mapping.items()
        },
    )
    xml_records = _parse_records_by_header(
        OPEN_HOUSE_FORMATS.attach(xml_pages(xml_files), xml_files, providers),
        field_mapping,
    )
    return json_records.unionByName(xml_records).withColumns(
        {name: parse_utc_timestamp(name) for name in ("starts_at", "ends_at")}
    )


def media_records(files: DataFrame) -> DataFrame:
    """Parse the media feed into one record per photo."""
    return _parse_records_by_header(
        xml_pages(filter_feed_files(files, "media")), MEDIA_FIELDS
    )


def history_records(files: DataFrame) -> DataFrame:
    """Parse records from the history feed."""
    records = _parse_records_by_header(
        xml_pages(filter_feed_files(files, "history")), HISTORY_FIELDS
    )
    return records.withColumns(
        {
            "updated_at": parse_utc_timestamp("updated_at"),
            "price": parse_number("price"),
        }
    )


def explode_header_fields(files: DataFrame, *entities: str) -> DataFrame:
    """Explode header-based XML records into one row per field, regardless of which columns they have."""
    pages = xml_pages(
        filter_feed_files(files, *entities).filter(col("file_format") == "xml")
    )
    records = explode_page_records(pages, width_of_header)
    fields = when(col("reject_reason").isNull(), col("record"))
    return records.select(
        "*", posexplode_outer(fields).alias("_index", "_text")
    ).select(
        "file_path",
        "record_no",
        (col("_index") + 1).alias("field_no"),
        "provider",
        "entity",
        get("header", "_index").alias("field_name"),
        col("_text").alias("field_value"),
        *REJECTION_COLUMNS,
    )


def count_records_per_page(files: DataFrame) -> DataFrame:
    """Return one row per feed page with ``page_fault``, ``declared_total``, ``received`` and ``rejected``.

    Records are counted within each page's array, without exploding them or extracting their fields.
    """
    pages = filter_feed_files(files)
    entity = col("entity")

    def is_valid_record(fields: Column) -> Column:
        reject_reason = (
            when(
                entity == "property",
                require_min_fields(_expected_listing_field_count())(fields),
            )
            .when(entity == "agent", require_min_fields(len(AGENT_FIELDS))(fields))
            .otherwise(width_of_header(fields))
        )
        return reject_reason.isNull()

    json_pages_df = parse_json_pages(
        pages.filter(_is_json()), "struct<ListingId: string>"
    )
    xml_pages_df = xml_pages(pages.filter(~_is_json()))
    parsed_feeds = (
        (json_pages_df, col("records")),
        (xml_pages_df, F.filter("records", is_valid_record)),
    )
    return union_feeds(
        parsed_df.withColumn("received", array_length(valid_records))
        .withColumn("rejected", array_length("records") - col("received"))
        .drop("records", "header")
        for parsed_df, valid_records in parsed_feeds
    )
