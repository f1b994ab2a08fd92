SELECT
    provider, listing_id, path,
    (row_number() OVER (PARTITION BY provider, listing_id, path ORDER BY places))::INT AS position, json_type, value
FROM (
    SELECT DISTINCT
        f.provider, listing_id, path, places, json_type,
        if(json_type IN ('object', 'array'), NULL, node ->> '$') AS value
    FROM latest_facts f
    JOIN json_values v ON v.provider = f.provider AND v.mlsid = f.mlsid
        AND v.modificationtimestamp IS NOT DISTINCT FROM f.modificationtimestamp
        AND v.seen_at IS NOT DISTINCT FROM f.dw_update_time
    WHERE path IN ('$.Heating[]', '$.Parking.Spaces')
)
