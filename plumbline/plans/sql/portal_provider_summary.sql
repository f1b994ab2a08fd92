WITH credited AS (
    SELECT
        coalesce((
            SELECT min(p.provider)
            FROM (SELECT provider, unnest(aliases || [provider]) AS name FROM providers) p
            WHERE replace(lower(p.name), '_', '') = replace(s.source_name, '_', '')
        ), 'other') AS provider,
        is_found,
        (
            SELECT arg_min(d.photo_count, d.age) FROM regional_documents d
            WHERE d.region_type = s.region_type AND d.region_key = s.region_key
                AND d.listing_id = s.listing_id
        ) AS photos
    FROM sampled_rows s
)
SELECT
    provider, count(*) AS sampled, count(*) FILTER (is_found) AS found,
    count(*) FILTER (photos < 3) AS short_found, 100 * found / sampled AS coverage_pct,
    100 * (1 - short_found / nullif(found, 0)) AS photo_coverage_pct
FROM credited
GROUP BY provider
