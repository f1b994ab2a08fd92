WITH days AS (
    SELECT DATE '2024-01-25' + n::INT AS day, day::TIMESTAMP AT TIME ZONE 'UTC' AS run_at FROM range(7) AS t (n)
), due AS (
    SELECT provider, listing_id, day, run_at, max(modified_at) AS due_at
    FROM listing_records
    JOIN days ON landed_at < run_at AND modified_at <= run_at - INTERVAL 10 MINUTE
    WHERE comparable
    GROUP BY ALL
), behind AS (
    SELECT
        d.provider, listing_id, day, count(f.mlsid) AS fact_rows,
        day - (row_number() OVER (PARTITION BY d.provider, listing_id ORDER BY day))::INT AS spell
    FROM due d
    LEFT JOIN fact_listings f ON f.provider = d.provider AND f.mlsid = listing_id AND dw_update_time < run_at
    GROUP BY d.provider, listing_id, day
    HAVING bool_or(modificationtimestamp >= due_at) IS NOT TRUE
)
SELECT
    provider, listing_id, min(day) AS first_day, count(*)::INT AS runs,
    nullif(max(day), DATE '2024-01-31') + 1 AS resolved_day,
    if(arg_min(fact_rows, day) = 0, 'not_in_warehouse', 'stale') AS reason
FROM behind
GROUP BY provider, listing_id, spell
