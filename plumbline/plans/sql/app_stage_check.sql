WITH passed AS (
    SELECT * FROM last_envelopes WHERE outcome = 'accepted'
), fields AS (
    SELECT
        provider, listing_id,
        unnest(['address1', 'zip_code', 'price', 'county', 'area_key']) AS field,
        unnest([
            regexp_replace(trim(e.display_address, ' '), ' +', ' ', 'g'),
            e.zip_code, e.listing_price::VARCHAR, c.real_county, c.area_key
        ]) AS expected,
        unnest([d.address1, d.zip_code, d.price::VARCHAR, d.county, d.area_key]) AS actual
    FROM passed e
    JOIN newest_documents d USING (provider, listing_id)
    LEFT JOIN city_entries c ON c.place_name = e.city
)
SELECT * FROM fields WHERE expected IS DISTINCT FROM actual
UNION ALL
SELECT provider, listing_id, 'missing', NULL, NULL
FROM passed ANTI JOIN newest_documents USING (provider, listing_id)
