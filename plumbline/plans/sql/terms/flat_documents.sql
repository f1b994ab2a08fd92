-- All documents, flattened. A smaller age means a newer document.
SELECT
    s.* EXCLUDE (current_listing, site),
    current_listing.provider, current_listing.vendor_mls_id AS listing_id,
    current_listing.external_id, current_listing.listing_status AS status,
    current_listing.list_date, current_listing.price,
    site.address1, site.zip_code, site.county, site.area_key, site.in_service_area,
    coalesce(len(assets), 0) AS photo_count,
    if(has_open_house, coalesce(len(open_house), 0), 0) AS event_count,
    list_filter(experts_info, lambda e: e.expert_type = 'listing-agent')[1] AS agent,
    (current_listing.provider <> '' AND listing_id <> '') IS TRUE AS has_key,
    status IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET') AS is_off,
    site.address1 IS DISTINCT FROM 'Undisclosed Address' AS disclosed,
    current_listing.listing_type IS DISTINCT FROM 'OWN' AS not_own,
    status IN ('ACTIVE', 'PENDING') AND to_index AND NOT to_delete AS is_indexed,
    disclosed AND NOT is_off AS on_market,
    created_at >= epoch(TIMESTAMP '2024-01-01') AS is_recent,
    row_number() OVER (ORDER BY updated_at DESC NULLS LAST, document_id DESC) AS age
FROM serving_listings s
