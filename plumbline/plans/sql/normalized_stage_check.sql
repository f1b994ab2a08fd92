WITH stored AS (
    SELECT * FROM latest_stages WHERE stage = 'normalized'
), passed AS (
    SELECT * FROM last_envelopes WHERE outcome <> 'rejected_basic'
), fields AS (
    SELECT
        provider, listing_id,
        unnest(['display_address', 'city', 'listing_price', 'listing_status']) AS field,
        unnest([
            regexp_replace(trim(e.display_address, ' '), ' +', ' ', 'g'),
            if(c.place_name IS NULL, e.city, c.real_city),
            e.listing_price::VARCHAR,
            upper(e.listing_status)
        ]) AS expected,
        unnest([s.display_address, s.city, s.listing_price::VARCHAR, s.listing_status]) AS actual
    FROM passed e
    JOIN stored s USING (provider, listing_id)
    LEFT JOIN city_entries c ON c.place_name = e.city
)
SELECT * FROM fields WHERE expected IS DISTINCT FROM actual
UNION ALL
SELECT provider, listing_id, 'missing', NULL, NULL
FROM passed ANTI JOIN stored USING (provider, listing_id)
