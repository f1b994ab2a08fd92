WITH counts AS (
    SELECT
        coalesce(p.provider, 'ALL') AS provider,
        count(warehouse_status) AS source_count,
        count(warehouse_status) FILTER (serving_status IS NULL) AS missing,
        count(serving_status) FILTER (warehouse_status IS NULL) AS surplus,
        count(warehouse_status) FILTER (photo_count = 0) AS no_photos,
        100 * (missing + surplus + no_photos) / nullif(source_count, 0) AS ratio_pct,
        source_count > 0 AND ratio_pct <= 1 AND missing <= 500 AND surplus <= 500 AS passed
    FROM providers p
    LEFT JOIN serving_pairs USING (provider)
    GROUP BY ROLLUP (p.provider)
)
SELECT * REPLACE (if(provider = 'ALL', bool_and(passed) OVER (), passed) AS passed) FROM counts
