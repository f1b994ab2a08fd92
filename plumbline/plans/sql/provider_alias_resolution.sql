WITH spellings AS (
    SELECT 'portal' AS seen_in, coalesce(source_name, '') AS spelling, count(*) AS row_count
    FROM portal_rows GROUP BY ALL
    UNION ALL
    SELECT 'mirror', coalesce(originatingsystemname, ''), count(*) FROM mirror_properties GROUP BY ALL
)
SELECT s.*, coalesce(p.provider, 'other') AS provider, provider_id, market_name, label
FROM spellings s
LEFT JOIN (SELECT *, unnest(aliases || [provider]) AS name FROM providers) p
    ON replace(lower(p.name), '_', '') = replace(lower(s.spelling), '_', '')
QUALIFY row_number() OVER (PARTITION BY seen_in, spelling ORDER BY p.provider) = 1
