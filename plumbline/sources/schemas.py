"""DDL schemas for the monitored tables; see ``docs/tables.md`` for column descriptions."""

PROVIDERS = """
    provider string, provider_id bigint, market_name string, label string, aliases array<string>,
    contacts_inline boolean, home_county string, home_origin string,
    single_types array<string>, multi_types array<string>,
    statuses_v1 array<string>, statuses_v2 array<string>, excluded_origins array<string>,
    house_types struct<other: array<string>, condo: array<string>, house: array<string>,
                       multifamily: array<string>, townhouse: array<string>>,
    field_map array<struct<field: string, own_name: string>>,
    feed_scope struct<min_price: double, min_photos: int, statuses: array<string>,
                      property_types: array<string>, origins: array<string>>,
    gates array<struct<gate: string, field: string, allowed: array<string>, minimum: double,
                       pattern: string>>
"""

PLACES = """
    place_id bigint, kind string, place_name string, real_city string, real_county string,
    area_key string, is_enabled boolean, geo_level int, geom array<struct<x: double, y: double>>
"""

LANDED_FILES = """
    file_path string, channel string, file_format string, provider string, entity string,
    feed_class string, pull_id bigint, page_no int, region_type string, region_key string,
    landed_at timestamp, payload string
"""

MIRROR_PROPERTIES = """
    property_id string, provider string, display_mlsnumber string, display_address string,
    street_number string, city string, state string, listing_price decimal(18,2),
    listing_status string, property_type string, property_sub_type string, total_bedrooms int,
    total_bathrooms double, listing_agent_id string, agent_name string, listing_office_id string,
    office_name string, originatingsystemname string, is_residential_lease string,
    description string, list_date date, mls_update_date timestamp, last_update_date timestamp,
    attributes struct<additional_remarks: string>, photos array<string>
"""

OPEN_HOUSES = """
    store string, provider string, mlnumber string, fromdate string, todate string,
    fromtime string, totime string, listprice decimal(18,2), status string,
    listingkeynumeric bigint, openhousedate date, openhousestarttime timestamp,
    openhouseendtime timestamp
"""

CONTACTS = """
    contact_id string, provider string, kind string, full_name string, email string,
    email2 string, email3 string, phone string, phone2 string, phone3 string,
    license_number string, office_name string, is_active boolean, mls_update_date timestamp
"""

FACT_LISTINGS = """
    listingkeynumeric bigint, provider string, mlsid string, house_status string,
    listingprice decimal(18,2), modificationtimestamp timestamp, dw_update_time timestamp,
    status string, housetype string, listingaddress string, city string, county string,
    zipcode string, beds int, baths double, sqft int, built int, latitude double,
    longitude double, accuracy string, hash_address_string string, is_duplicated boolean,
    primary_provider string, primary_listing_id string, is_filter boolean,
    internetentirelistingdisplay boolean, delivery_status int, agentkeynumeric string,
    officekeynumeric string, agentfullname string, agentpreferredphone string, agentemail string,
    agentstatelicense string, officename string, rawjson string
"""

DIM_PHOTOS = """
    resourcerecordkey bigint, provider string, mediaurl string, mediastatus string,
    delivery_code int
"""

METADATA_TRACKING = """
    property_id string, provider string, is_app_primary boolean, duplicate_type string,
    last_update_date bigint, mapper_timestamp timestamp, basic_filter_timestamp timestamp,
    normalizer_timestamp timestamp, mark_filter_timestamp timestamp,
    enrichment_timestamp timestamp, duplicate_cleaner_timestamp timestamp,
    normalizer_version string, enrichment_version string, basic_filter_version string
"""

STAGE_RECORDS = """
    property_id string, provider string, stage string, display_address string, city string,
    listing_price decimal(18,2), listing_status string, additional_remarks string,
    mls_update_date timestamp, last_update_date timestamp
"""

SERVING_LISTINGS = """
    document_id string,
    current_listing struct<vendor_mls_id: string, external_id: string, provider: string,
                           listing_status: string, listing_type: string, list_date: bigint,
                           price: decimal(18,2)>,
    site struct<address1: string, zip_code: string, county: string, neighborhood: string,
                area_key: string, in_service_area: boolean>,
    assets array<struct<url: string>>,
    open_house array<struct<start_ms: bigint, time_label: string>>,
    experts_info array<struct<expert_type: string, agent_name: string, agent_email: string,
                              agent_phone: string, agent_license: string, office_name: string>>,
    has_open_house boolean, has_offer_prediction boolean, to_index boolean, to_delete boolean,
    created_at bigint, updated_at bigint
"""

OFFER_PREDICTIONS = """
    prediction_id string, external_id string, price_prediction struct<price: double>,
    predictions array<struct<amount: double, probability: double>>, updated_at bigint
"""

SCHEMAS = {
    "providers": PROVIDERS,
    "places": PLACES,
    "landed_files": LANDED_FILES,
    "mirror_properties": MIRROR_PROPERTIES,
    "open_houses": OPEN_HOUSES,
    "contacts": CONTACTS,
    "fact_listings": FACT_LISTINGS,
    "dim_photos": DIM_PHOTOS,
    "metadata_tracking": METADATA_TRACKING,
    "stage_records": STAGE_RECORDS,
    "serving_listings": SERVING_LISTINGS,
    "offer_predictions": OFFER_PREDICTIONS,
}
