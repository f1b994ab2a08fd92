"""Job harness and row builders for small test tables. All names, addresses and contact details are synthetic.

Each row builder defaults to a valid listing that is consistent across all stores, so a test only
overrides the fields needed to introduce a defect.
"""

import json
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline import Options, output_folder, read_verdict
from plumbline.listings.tracking import STAGES
from plumbline.sources.schemas import SCHEMAS

Row = dict[str, Any]

AS_OF = Options().as_of
NOON = datetime(2024, 1, 30, 12, tzinfo=UTC)
NOON_TEXT = "2024-01-30T12:00:00Z"
EVENT_MILLIS = 1_706_994_000_000
PRICE = Decimal("500000.00")
PORTAL_HEADER = (
    "MLS#,SOURCE,PROPERTY TYPE,ADDRESS,CITY,ZIP OR POSTAL CODE,DAYS ON MARKET"
)

_id_counter = count()


def minutes(number: float) -> timedelta:
    return timedelta(minutes=number)


class World:
    """Run jobs against a data directory of initially empty, append-only tables and read their output."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.data_dir = root / "data"
        self.output_dir = root / "output"
        self.options = Options(output_dir=str(self.output_dir))
        for table in SCHEMAS:
            (self.data_dir / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: Row) -> None:
        """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        assert all(set(row) <= set(schema.names) for row in rows)
        table_dir = self.data_dir / f"{table}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_writing")
        (table_dir / "_writing").rename(table_dir / f"{next(_id_counter):06}.parquet")

    def choose(self, **options: Any) -> None:
        self.options = replace(self.options, **options)

    def run(self, job: Callable[..., DataFrame], **parameters: Any) -> DataFrame:
        return job(self.spark, str(self.data_dir), self.options, **parameters)

    def folder(self, job: Callable[..., DataFrame], output_name: str) -> Path:
        """Return the directory of an output's current version, or its root directory if unversioned."""
        root = self.output_dir / job.__name__ / output_name
        if not (root / "version=1").exists():
            return root
        return (
            root
            / Path(
                output_folder(
                    self.spark, str(self.output_dir), job.__name__, output_name
                )
            ).name
        )

    def output(self, job: Callable[..., DataFrame], path: str) -> DataFrame:
        output_name, _, partition = path.partition("/")
        return self.spark.read.parquet(str(self.folder(job, output_name) / partition))

    def verdict(self, job: Callable[..., DataFrame]) -> Row:
        return read_verdict(self.spark, str(self.output_dir), job.__name__)

    def add_catalog(self, *providers: Row) -> None:
        self.add("providers", *(providers or [provider()]))
        self.add("places", place(1), place(2, kind="zip", place_name="90001"))

    def add_healthy(self, *listing_ids: str, with_open_house: bool = False) -> None:
        """Add consistent listings for provider ``oak`` to every store."""
        self.add(
            "landed_files",
            json_page(*map(feed_record, listing_ids)),
            raw_file(*map(envelope, listing_ids)),
            portal_file(
                *(
                    f"{listing_id},Oak,House,1 Main St,Springvale,90001,3"
                    for listing_id in listing_ids
                )
            ),
        )
        self.add("mirror_properties", *map(mirror_row, listing_ids))
        self.add("metadata_tracking", *map(tracking_row, listing_ids))
        self.add(
            "stage_records",
            *(
                stage_row(listing_id, stage)
                for listing_id in listing_ids
                for stage in _STORED_STAGES
            ),
        )
        raw_json_by_id = {
            listing_id: json.dumps(feed_record(listing_id, OriginalListPrice=500000))
            for listing_id in listing_ids
        }
        facts = [
            fact(listing_id, rawjson=raw_json_by_id[listing_id])
            for listing_id in listing_ids
        ]
        self.add("fact_listings", *facts)
        self.add(
            "dim_photos",
            *(photo(row["listingkeynumeric"]) for row in facts for _ in range(3)),
        )
        self.add(
            "offer_predictions",
            *(prediction(f"ext-{listing_id}") for listing_id in listing_ids),
        )
        open_house_fields = {}
        if with_open_house:
            self.add(
                "landed_files",
                json_page(*map(event_record, listing_ids), entity="open_house"),
            )
            self.add("open_houses", *map(open_house, listing_ids))
            self.add(
                "open_houses",
                *(warehouse_event(row["listingkeynumeric"]) for row in facts),
            )
            serving_event = {"start_ms": EVENT_MILLIS, "time_label": "1:00-4:00PM"}
            open_house_fields = {"has_open_house": True, "open_house": [serving_event]}
        self.add(
            "serving_listings",
            *(document(listing_id, **open_house_fields) for listing_id in listing_ids),
        )


_STORED_STAGES = ("mapped", "normalized", "staging")


def provider(code: str = "oak", **changes: Any) -> Row:
    return {
        "provider": code,
        "provider_id": next(_id_counter),
        "market_name": f"mkt_{code}",
        "label": code.title(),
        "aliases": [f"{code.upper()}_LS"],
        "contacts_inline": True,
        "home_county": "Lake",
        "home_origin": "Board",
        "single_types": ["house"],
        "multi_types": ["duplex"],
        "statuses_v1": ["Active"],
        "statuses_v2": ["Active", "New"],
        "excluded_origins": [],
        "house_types": {
            "other": ["lot"],
            "house": ["house", "lot"],
            "multifamily": ["duplex"],
        },
        "field_map": [],
        "feed_scope": {},
        "gates": [
            {"gate": "basic", "field": "state", "allowed": ["ca"]},
            {"gate": "basic", "field": "listing_price", "minimum": 30000.0},
            {"gate": "mark", "field": "zip_code", "pattern": "[0-9]{5}"},
        ],
    } | changes


def place(place_id: int, **changes: Any) -> Row:
    return {
        "place_id": place_id,
        "kind": "city",
        "place_name": "Springvale",
        "real_city": "Springvale",
        "real_county": "Lake",
        "area_key": "A1",
        "is_enabled": True,
    } | changes


def mirror_row(listing_id: str | None, **changes: Any) -> Row:
    return {
        "property_id": listing_id,
        "provider": "oak",
        "display_mlsnumber": f"#{listing_id}",
        "display_address": "1 Main St",
        "street_number": "1",
        "city": "Springvale",
        "state": "CA",
        "listing_price": PRICE,
        "listing_status": "Active",
        "property_sub_type": "House",
        "total_bedrooms": 3,
        "office_name": "Hill Realty",
        "originatingsystemname": "Board",
        "list_date": date(2024, 1, 2),
        "mls_update_date": NOON,
        "last_update_date": NOON,
        "attributes": {"additional_remarks": "Call first"},
        "photos": ["a", "b", "c"],
    } | changes


def fact(listing_id: str | None, **changes: Any) -> Row:
    return {
        "listingkeynumeric": next(_id_counter),
        "provider": "oak",
        "mlsid": listing_id,
        "house_status": "Active",
        "listingprice": PRICE,
        "modificationtimestamp": NOON,
        "dw_update_time": NOON + minutes(1),
        "status": "Active",
        "housetype": "HOUSE",
        "city": "Springvale",
        "zipcode": "90001",
        "is_duplicated": False,
        "is_filter": False,
        "internetentirelistingdisplay": True,
        "delivery_status": 200,
        "agentfullname": "Sam Vale",
    } | changes


def duplicate_fact(listing_id: str, primary_id: str | None, **changes: Any) -> Row:
    duplicate_fields = {
        "is_duplicated": True,
        "primary_provider": "oak",
        "primary_listing_id": primary_id,
    }
    return fact(listing_id, **(duplicate_fields | changes))


def photo(key: int | None, **changes: Any) -> Row:
    defaults = {
        "provider": "oak",
        "mediaurl": "a.jpg",
        "mediastatus": "Valid",
        "delivery_code": 200,
    }
    return {"resourcerecordkey": key} | defaults | changes


def contact(contact_id: str, kind: str = "agent", **changes: Any) -> Row:
    key_fields = {"contact_id": contact_id, "provider": "oak", "kind": kind}
    return key_fields | {"is_active": True, "mls_update_date": NOON} | changes


def open_house(listing_id: str, **changes: Any) -> Row:
    schedule = {
        "fromdate": "2024-02-03",
        "todate": "2024-02-03",
        "fromtime": "13:00",
        "totime": "16:00",
    }
    return (
        {"store": "mirror", "provider": "oak", "mlnumber": f"#{listing_id}"}
        | schedule
        | changes
    )


def warehouse_event(key: int | None, **changes: Any) -> Row:
    schedule = {
        "openhousedate": NOON.date(),
        "openhousestarttime": NOON,
        "openhouseendtime": NOON,
    }
    return (
        {"store": "warehouse", "provider": "oak", "listingkeynumeric": key}
        | schedule
        | changes
    )


def event_record(listing_id: str | None, key: str | None = "E1", **changes: Any) -> Row:
    """Build a feed record for the same event as :func:`open_house`, starting at :data:`EVENT_MILLIS`."""
    schedule = {
        "OpenHouseStartTime": "2024-02-03T21:00:00Z",
        "OpenHouseEndTime": "2024-02-04T00:00:00Z",
    }
    return {"ListingId": listing_id, "OpenHouseKey": key} | schedule | changes


def tracking_row(listing_id: str, **changes: Any) -> Row:
    timestamps = {
        f"{stage}_timestamp": NOON + minutes(index)
        for index, stage in enumerate(STAGES)
    }
    versions = {
        f"{stage}_version": "1"
        for stage in ("normalizer", "enrichment", "basic_filter")
    }
    base_fields = {"property_id": listing_id, "provider": "oak", "is_app_primary": True}
    updated_at_ms = int((NOON + minutes(10)).timestamp() * 1000)
    return (
        base_fields
        | timestamps
        | versions
        | {"last_update_date": updated_at_ms}
        | changes
    )


def stage_row(listing_id: str | None, stage: str, **changes: Any) -> Row:
    return {
        "property_id": listing_id,
        "provider": "oak",
        "stage": stage,
        "display_address": "1 Main St",
        "city": "Springvale",
        "listing_price": PRICE,
        "listing_status": "Active" if stage == "mapped" else "ACTIVE",
        "additional_remarks": "Call first" if stage == "staging" else None,
        "mls_update_date": NOON,
        "last_update_date": NOON,
    } | changes


def document(listing_id: str | None, **changes: Any) -> Row:
    """Build a serving document; ``changes`` can override nested struct fields by their unqualified names."""
    created_at = int(NOON.timestamp())
    listing = {
        "vendor_mls_id": listing_id,
        "external_id": f"ext-{listing_id}",
        "provider": "oak",
        "listing_status": "ACTIVE",
        "listing_type": None,
        "list_date": created_at,
        "price": PRICE,
    }
    site = {
        "address1": "1 Main St",
        "zip_code": "90001",
        "county": "Lake",
        "area_key": "A1",
        "in_service_area": True,
    }
    for struct in (listing, site):
        struct.update(
            {name: changes.pop(name) for name in list(changes) if name in struct}
        )
    blank_contact_fields = dict.fromkeys(
        ("agent_email", "agent_phone", "office_name"), ""
    )
    return {
        "document_id": f"doc-{next(_id_counter):06}",
        "current_listing": listing,
        "site": site,
        "assets": [{"url": "a.jpg"}] * 3,
        "experts_info": [
            {"expert_type": "listing-agent", "agent_name": "Sam Vale"}
            | blank_contact_fields
        ],
        "has_offer_prediction": True,
        "to_index": True,
        "to_delete": False,
        "created_at": created_at,
        "updated_at": created_at,
    } | changes


def prediction(
    external_id: str | None, price: float | None = 500_000.0, **changes: Any
) -> Row:
    return {
        "prediction_id": f"pred-{next(_id_counter):06}",
        "external_id": external_id,
        "price_prediction": {"price": price},
        "predictions": prediction_curve((1, 91), (2, 95)),
        "updated_at": int(NOON.timestamp()),
    } | changes


def prediction_curve(*points: tuple | None) -> list[Row | None]:
    return [point and {"amount": point[0], "probability": point[1]} for point in points]


def landed_file(
    payload: str, channel: str = "feed", file_format: str = "json", **changes: Any
) -> Row:
    file_id = next(_id_counter)
    return {
        "file_path": f"{channel}/{file_id:06}.{file_format}",
        "channel": channel,
        "file_format": file_format,
        "provider": None if channel == "portal" else "oak",
        "entity": "property",
        "feed_class": "residential" if channel == "feed" else None,
        "pull_id": file_id if channel == "feed" else None,
        "landed_at": NOON,
        "payload": payload,
    } | changes


def feed_record(listing_id: str | None, **changes: Any) -> Row:
    return {
        "ListingId": listing_id,
        "StandardStatus": "Active",
        "ListPrice": 500000,
        "StateOrProvince": "CA",
        "LotSizeSquareFeet": 4000,
        "LivingArea": 1500,
        "PostalCode": "90001",
        "UnparsedAddress": "1 Main St",
        "ModificationTimestamp": NOON_TEXT,
    } | changes


def json_page(*records: Any, total: int | None = None, **changes: Any) -> Row:
    page = {"@odata.count": len(records) if total is None else total, "value": records}
    return landed_file(json.dumps(page), **changes)


def xml_text(header: list[str], *rows: list[str], total: int | None = None) -> str:
    def format_element(tag: str, fields: list[str]) -> str:
        delimited_fields = "\t".join(["", *map(escape, fields), ""])
        return f"<{tag}>{delimited_fields}</{tag}>\n"

    data_elements = "".join(format_element("DATA", row) for row in rows)
    declared_count = len(rows) if total is None else total
    return f'<RETS>\n<COUNT Records="{declared_count}"/>\n{format_element("COLUMNS", header)}{data_elements}</RETS>'


def xml_page(
    header: list[str], *rows: list[str], total: int | None = None, **changes: Any
) -> Row:
    return landed_file(
        xml_text(header, *rows, total=total), file_format="xml", **changes
    )


def envelope(listing_id: str | None, **changes: Any) -> Row:
    data = {
        "property_id": listing_id,
        "display_address": "1 Main St",
        "city": "Springvale",
        "state": "CA",
        "zip_code": "90001",
        "listing_price": 500000,
        "listing_status": "Active",
    }
    return {"data": data | changes, "meta": {"flow": "UPDATED"}}


def raw_file(*envelopes: Any, **changes: Any) -> Row:
    """Build a raw file row, padding the payload so it is not classified as a test upload."""
    return landed_file(json.dumps(envelopes).ljust(2001), "raw", **changes)


def portal_file(*lines: str, **changes: Any) -> Row:
    region = {"region_type": "county", "region_key": "Lake"}
    return landed_file(
        "\n".join([PORTAL_HEADER, *lines]), "portal", "csv", **(region | changes)
    )
