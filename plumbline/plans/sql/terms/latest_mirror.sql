-- Each listing's latest mirror version.
SELECT *, property_id AS listing_id
FROM mirror_properties
WHERE provider <> '' AND property_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY provider, property_id
    ORDER BY mls_update_date DESC NULLS LAST, last_update_date DESC NULLS LAST
) = 1
