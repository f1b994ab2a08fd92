WITH missing AS (
    SELECT provider, listing_id, listingkeynumeric
    FROM latest_facts ANTI JOIN newest_indexed USING (provider, listing_id)
    WHERE servable
), held AS (
    SELECT 'mirror' AS store, provider, property_id AS listing_id, to_json(t) AS whole FROM mirror_properties t
    UNION ALL SELECT 'stages', provider, property_id, to_json(t) FROM stage_records t
    UNION ALL SELECT 'tracking', provider, property_id, to_json(t) FROM metadata_tracking t
    UNION ALL SELECT 'warehouse', provider, mlsid, to_json(t) FROM fact_listings t
    UNION ALL SELECT 'serving', current_listing.provider, current_listing.vendor_mls_id, to_json(t)
    FROM serving_listings t
    UNION ALL SELECT 'photos', m.provider, listing_id, to_json(t)
    FROM dim_photos t JOIN missing m ON t.provider = m.provider AND t.resourcerecordkey = m.listingkeynumeric
    UNION ALL SELECT 'events', m.provider, listing_id, to_json(t)
    FROM open_houses t JOIN missing m USING (provider, listingkeynumeric) WHERE t.store = 'warehouse'
)
SELECT provider, listing_id, store, count(whole) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM (
    SELECT *, unnest(['mirror', 'stages', 'tracking', 'warehouse', 'photos', 'events', 'serving']) AS store FROM missing
)
LEFT JOIN held USING (provider, listing_id, store)
GROUP BY ALL
