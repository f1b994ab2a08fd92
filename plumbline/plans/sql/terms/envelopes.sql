-- One row per raw listing envelope.
SELECT
    file_path, provider, landed_at, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day,
    strlen(payload) > 2000 AND NOT regexp_matches(lower(file_path), 'auto|test') AS is_real,
    generate_subscripts(json_extract(doc, '$[*]'), 1)::INT AS record_no,
    unnest(json_extract(doc, '$[*]')) AS envelope
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM landed_files)
WHERE channel = 'raw' AND entity = 'property' AND json_type(doc) = 'ARRAY'
