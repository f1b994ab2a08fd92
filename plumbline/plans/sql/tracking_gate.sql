WITH counts AS (
    SELECT
        coalesce(p.provider, 'ALL') AS provider, count(listing_id) AS source_count,
        count(*) FILTER (outcome = 'missing') AS missing,
        count(*) FILTER (outcome = 'unknown_city') AS unknown_city,
        count(*) FILTER (outcome = 'broken') AS broken,
        100 * (missing + broken) / nullif(source_count, 0) AS ratio_pct,
        source_count > 0 AND ratio_pct <= 1 AND missing <= 500 AND broken <= 500 AS passed
    FROM providers p
    LEFT JOIN processing_audit USING (provider)
    GROUP BY ROLLUP (p.provider)
)
SELECT * REPLACE (if(provider = 'ALL', bool_and(passed) OVER (), passed) AS passed) FROM counts
