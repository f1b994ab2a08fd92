WITH zips AS (
    SELECT
        provider, zip_code, listing_flag, coverage_flag,
        CASE
            WHEN coverage_flag IS NULL THEN 'uncovered'
            WHEN coverage_flag <> listing_flag THEN 'flag_differs'
            WHEN coverage_flag THEN 'aligned'
            ELSE 'out_of_service'
        END AS outcome
    FROM (
        SELECT provider, zip_code, bool_or(in_service_area IS TRUE) AS listing_flag
        FROM flat_documents
        WHERE is_indexed AND provider IS NOT NULL AND zip_code <> ''
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT place_name AS zip_code, bool_or(is_enabled IS TRUE) AS coverage_flag
        FROM places WHERE kind = 'zip' GROUP BY ALL
    ) USING (zip_code)
)
SELECT *, 100 * count(*) FILTER (outcome <> 'aligned') OVER own / count(*) OVER own AS misaligned_pct
FROM zips
WINDOW own AS (PARTITION BY provider)
