SELECT
    provider, listing_id,
    CASE WHEN photo_count IS NULL THEN 'missing' WHEN delivered IS NULL THEN 'surplus'
        WHEN photo_count < delivered THEN 'too_few' ELSE 'too_many' END AS outcome,
    delivered AS expected, photo_count AS actual, photo_count - delivered AS difference
FROM (SELECT * FROM fact_photo_counts WHERE publishable)
FULL JOIN newest_indexed USING (provider, listing_id)
WHERE delivered IS DISTINCT FROM photo_count
