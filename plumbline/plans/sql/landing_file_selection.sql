SELECT
    file_path, provider, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day,
    strlen(payload) AS size_bytes,
    (row_number() OVER (PARTITION BY provider, landed_day ORDER BY landed_at DESC, file_path))::INT
        AS file_rank
FROM landed_files
WHERE channel = 'raw' AND entity = 'property' AND strlen(payload) > 2000
    AND NOT regexp_matches(lower(file_path), 'auto|test')
