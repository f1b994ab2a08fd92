-- Each region's portal rows in scope, one per id, and whether the region shows that id.
SELECT
    p.* REPLACE (coalesce(lower(source_name), '') AS source_name),
    EXISTS (
        SELECT 1 FROM regional_documents d
        WHERE d.region_type = p.region_type AND d.region_key = p.region_key
            AND d.listing_id = p.listing_id
    ) AS is_found
FROM portal_rows p
WHERE outcome = 'kept' AND region_type IS NOT NULL AND region_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region_type, region_key, listing_id
    ORDER BY landed_at DESC, file_path DESC, record_no DESC
) = 1
