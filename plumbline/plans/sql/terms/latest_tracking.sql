-- Each listing's latest tracking row.
SELECT *
FROM tracking_rows
QUALIFY row_number() OVER (
    PARTITION BY provider, listing_id ORDER BY last_update_date DESC NULLS LAST
) = 1
