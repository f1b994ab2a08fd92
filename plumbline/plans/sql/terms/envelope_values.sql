-- One row per envelope and lower-cased field name, with the last value under that name.
SELECT file_path, record_no, lower(name) AS name, last(text ORDER BY place) AS text
FROM (
    SELECT
        file_path, record_no,
        generate_subscripts(json_keys(envelope, '$.data'), 1) AS place,
        unnest(json_keys(envelope, '$.data')) AS name,
        unnest(json_extract_string(envelope, '$.data.*')) AS text
    FROM envelopes
)
GROUP BY ALL
