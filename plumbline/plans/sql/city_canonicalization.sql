SELECT
    provider, listing_id, city,
    CASE
        WHEN place_name IS NOT NULL THEN 'enabled'
        WHEN city IN (SELECT p.place_name FROM places p WHERE p.kind = 'city') THEN 'disabled'
        ELSE 'unknown'
    END AS outcome,
    real_city, real_county, area_key
FROM latest_mirror
LEFT JOIN city_entries ON place_name = city
