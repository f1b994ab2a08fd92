SELECT
    region_type, region_key, provider, count(*) AS listings, count(s.is_found) AS found,
    count(s.is_found) FILTER (photo_count < 3) AS short_found,
    count(*) FILTER (photo_count < 3) - short_found AS short_other,
    100 * (1 - short_found / nullif(found, 0)) AS photo_coverage_pct
FROM (
    SELECT * FROM regional_documents WHERE has_key
    QUALIFY age = min(age) OVER (PARTITION BY region_type, region_key, provider, listing_id)
)
LEFT JOIN sampled_rows s USING (region_type, region_key, listing_id)
GROUP BY region_type, region_key, provider
