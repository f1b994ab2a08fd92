WITH sides AS (
    SELECT provider, listing_id, 'missing' AS outcome, count(DISTINCT nullif(event_key, '')) AS events
    FROM event_records GROUP BY ALL
    UNION ALL
    SELECT provider, listing_id, 'surplus', count(*) FROM published_events GROUP BY ALL
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY provider, listing_id) = 1
