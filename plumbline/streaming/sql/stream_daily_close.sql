-- The counts of all days, as they stand once the input has ended.
WITH changes AS (
    SELECT
        provider, listing_id, modified_at, (modified_at AT TIME ZONE 'UTC')::DATE AS change_day,
        min(landed_at AT TIME ZONE 'UTC') AS arrived_at
    FROM listing_records
    WHERE has_key AND modified_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    provider, change_day, count(*) FILTER (on_time) AS closed_changes,
    count(DISTINCT listing_id) FILTER (on_time) AS closed_listings, count(*) FILTER (NOT on_time) AS late_changes
FROM (SELECT *, arrived_at < change_day + INTERVAL '1 day 10 minutes' AS on_time FROM changes)
GROUP BY ALL
