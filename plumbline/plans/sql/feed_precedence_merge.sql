SELECT
    provider, listing_id, feed_class, status, price, living_area, modified_at,
    count(*) OVER (PARTITION BY provider, listing_id) - 1 AS replaced
FROM listing_records
WHERE has_key
QUALIFY row_number() OVER (
    PARTITION BY provider, listing_id
    ORDER BY feed_class IS DISTINCT FROM 'income', landed_at DESC, file_path DESC, record_no DESC
) = 1
