WITH counts AS (
    SELECT provider, listing_id, coalesce(complete, 0) AS expected, coalesce(event_count, 0) AS actual
    FROM (
        SELECT provider, listing_id, count(*) AS complete
        FROM published_events
        WHERE openhousedate IS NOT NULL AND openhousestarttime IS NOT NULL
            AND openhouseendtime IS NOT NULL
        GROUP BY ALL
    )
    FULL JOIN newest_indexed USING (provider, listing_id)
)
SELECT
    provider, listing_id,
    CASE WHEN actual = 0 THEN 'missing' WHEN expected = 0 THEN 'surplus'
        WHEN actual < expected THEN 'too_few' ELSE 'too_many' END AS outcome,
    expected, actual
FROM counts
WHERE expected <> actual
