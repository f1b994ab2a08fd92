SELECT
    provider, listing_id, (row_number() OVER versions)::INT AS version_no, mls_update_date,
    last_update_date, copies, listing_status, listing_price,
    (listing_price::DECIMAL(19, 2) - lag(listing_price) OVER versions)::DECIMAL(19, 2) AS price_change
FROM (
    SELECT
        provider, property_id AS listing_id, mls_update_date, last_update_date, listing_status,
        listing_price, count(*) AS copies
    FROM mirror_properties
    WHERE provider <> '' AND property_id <> ''
    GROUP BY ALL
)
WINDOW versions AS (
    PARTITION BY provider, listing_id ORDER BY mls_update_date NULLS LAST, last_update_date NULLS LAST
)
