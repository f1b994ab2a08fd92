SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY source, provider, path) > 1 AS type_drift
FROM (
    SELECT
        source, coalesce(provider, '') AS provider, path, json_type, count(*) AS occurrences,
        count(DISTINCT record_id) AS records, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM json_values
    GROUP BY ALL
)
