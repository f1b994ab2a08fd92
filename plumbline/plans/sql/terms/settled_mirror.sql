-- The eligible listings that processing has had five hours for.
SELECT *
FROM judged_mirror
WHERE eligible_v1 AND attributes IS NOT NULL
    AND mls_update_date < TIMESTAMPTZ '2024-01-30 19:00:00Z'
