SELECT DISTINCT
    provider, listing_id, modified_at AS changed_at, modified_at + INTERVAL 10 MINUTE AS deadline
FROM listing_records r
WHERE comparable AND modified_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fact_listings f
    WHERE f.provider = r.provider AND f.mlsid = r.listing_id
        AND f.modificationtimestamp >= r.modified_at
        AND f.dw_update_time BETWEEN r.modified_at AND r.modified_at + INTERVAL 10 MINUTE
)
