SELECT
    provider, listing_id, photo_count::BIGINT AS feed_photos,
    coalesce(photos, 0) AS warehouse_photos, warehouse_photos = 0 AS no_photos
FROM recent_records
LEFT JOIN fact_photo_counts USING (provider, listing_id)
QUALIFY row_number() OVER (
    PARTITION BY provider, listing_id
    ORDER BY modified_at DESC, landed_at DESC, file_path DESC, record_no DESC
) = 1
