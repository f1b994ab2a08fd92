WITH listings AS (
    SELECT
        provider, f[list_position(header, 'ListingId')] AS listing_id, count(*) AS feed_rows,
        count(DISTINCT f[list_position(header, 'MediaKey')]) AS feed_photos
    FROM xml_records
    WHERE entity = 'media'
    GROUP BY ALL
)
SELECT l.*, coalesce(photos, 0) AS warehouse_photos, warehouse_photos - feed_photos AS difference
FROM listings l
LEFT JOIN fact_photo_counts USING (provider, listing_id)
WHERE provider <> '' AND listing_id <> ''
