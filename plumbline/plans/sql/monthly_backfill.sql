WITH slices AS (
    SELECT
        provider, feed_class,
        greatest(month, TIMESTAMP '2023-02-15') AT TIME ZONE 'UTC' AS slice_start,
        least(month + INTERVAL 1 MONTH, TIMESTAMP '2024-01-23') AT TIME ZONE 'UTC' AS slice_end
    FROM (
        SELECT DISTINCT
            provider, feed_class,
            unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH))
                AS month
        FROM landed_files
        WHERE channel = 'feed' AND entity = 'history'
            AND provider IS NOT NULL AND feed_class IS NOT NULL
    )
)
SELECT
    s.*, count(h.record_no) AS records, count(DISTINCT h.listing_id) AS listings,
    count(*) FILTER (NOT h.is_off) AS on_market, count(*) FILTER (h.is_off) AS off_market
FROM slices s
LEFT JOIN history_records h ON h.provider = s.provider AND h.feed_class = s.feed_class
    AND h.updated_at >= s.slice_start AND h.updated_at < s.slice_end
GROUP BY ALL
