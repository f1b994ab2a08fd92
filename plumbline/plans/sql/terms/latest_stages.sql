-- Each listing's latest row in each stage.
SELECT *, property_id AS listing_id
FROM stage_records
WHERE provider <> '' AND property_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY stage, provider, property_id
    ORDER BY mls_update_date DESC NULLS LAST, last_update_date DESC NULLS LAST
) = 1
