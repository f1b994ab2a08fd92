WITH decoded AS (
    SELECT file_path, count(*) AS good
    FROM (
        SELECT file_path FROM json_records UNION ALL SELECT file_path FROM xml_records
        UNION ALL SELECT file_path FROM envelopes
    )
    GROUP BY file_path
), contents AS (
    SELECT file_path, count(DISTINCT nullif(listing_id, '')) AS ids, max(changed_at) AS last_change
    FROM (
        SELECT file_path, listing_id, modified_at AS changed_at FROM listing_records
        UNION ALL SELECT file_path, listing_id, updated_at FROM history_records
        UNION ALL SELECT file_path, listing_id, mls_update_date FROM gated_envelopes
        UNION ALL SELECT file_path, listing_id, NULL FROM event_records
        UNION ALL SELECT file_path, f[list_position(header, 'ListingId')], NULL FROM xml_records WHERE entity = 'media'
    )
    GROUP BY file_path
)
SELECT
    file_path, 1 AS load_no, total IS NOT NULL AS readable, coalesce(good, 0) AS records,
    (coalesce(total, 0) - records)::BIGINT AS rejected, if(provider <> '', coalesce(ids, 0), 0) AS listings,
    last_change
FROM landed_files
LEFT JOIN readable_files USING (file_path)
LEFT JOIN decoded USING (file_path)
LEFT JOIN contents USING (file_path)
WHERE channel = 'feed' OR channel = 'raw' AND entity = 'property'
