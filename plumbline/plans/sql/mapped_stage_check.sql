WITH stored AS (
    SELECT * FROM latest_stages WHERE stage = 'mapped'
), fields AS (
    SELECT
        provider, listing_id,
        unnest(['display_address', 'city', 'listing_price', 'listing_status']) AS field,
        unnest([e.display_address, e.city, e.listing_price::VARCHAR, e.listing_status]) AS expected,
        unnest([s.display_address, s.city, s.listing_price::VARCHAR, s.listing_status]) AS actual
    FROM last_envelopes e
    JOIN stored s USING (provider, listing_id)
)
SELECT * FROM fields WHERE expected IS DISTINCT FROM actual
UNION ALL
SELECT provider, listing_id, 'missing', NULL, NULL
FROM last_envelopes ANTI JOIN stored USING (provider, listing_id)
