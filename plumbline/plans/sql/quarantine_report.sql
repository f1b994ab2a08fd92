WITH decoded AS (
    SELECT file_path, count(*) AS good
    FROM (
        SELECT file_path FROM json_records UNION ALL SELECT file_path FROM xml_records
        UNION ALL SELECT file_path FROM envelopes UNION ALL SELECT file_path FROM portal_rows
    )
    GROUP BY file_path
)
SELECT
    channel, entity, coalesce(provider, '') AS provider, count(*) AS files,
    count(*) FILTER (total IS NULL) AS unreadable_files,
    coalesce(sum(good), 0)::BIGINT AS records,
    coalesce(sum(total - coalesce(good, 0)), 0)::BIGINT AS rejected_rows
FROM landed_files
LEFT JOIN readable_files USING (file_path)
LEFT JOIN decoded USING (file_path)
WHERE channel IN ('feed', 'portal') OR channel = 'raw' AND entity = 'property'
GROUP BY ALL
