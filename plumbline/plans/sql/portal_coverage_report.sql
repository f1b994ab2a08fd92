SELECT
    region_type, region_key, source_name, count(*) AS sampled, count(*) FILTER (is_found) AS found,
    sampled - found AS missing, 100 * found / sampled AS coverage_pct, missing = 0 AS passed
FROM sampled_rows
GROUP BY region_type, region_key, source_name
