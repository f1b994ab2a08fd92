SELECT
    s.stage, s.provider, count(*) AS rows_before, count(f.listing_id) AS rows_removed,
    rows_before - rows_removed AS rows_after, count(DISTINCT f.listing_id) AS listings_removed
FROM stage_records s
LEFT JOIN latest_facts f
    ON f.provider = s.provider AND f.listing_id = s.property_id AND f.status = 'Delete'
GROUP BY s.stage, s.provider
