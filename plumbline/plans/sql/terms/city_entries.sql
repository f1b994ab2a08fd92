-- Each spelling's enabled dictionary row with the smallest id.
SELECT place_name, real_city, real_county, area_key
FROM places
WHERE kind = 'city' AND is_enabled AND place_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_name ORDER BY place_id) = 1
