WITH counted AS (
    SELECT provider, 'source' AS what FROM feed_photos_vs_warehouse
    UNION ALL SELECT provider, 'no_photos' FROM feed_photos_vs_warehouse WHERE no_photos
    UNION ALL SELECT provider, outcome FROM recent_feed_vs_warehouse
    UNION ALL SELECT provider, 'orphan' FROM feed_orphan_agents
    UNION ALL SELECT provider, 'announced' FROM event_records GROUP BY provider, listing_id
    UNION ALL SELECT provider, 'events_' || outcome FROM feed_open_houses_vs_warehouse
    UNION ALL
    SELECT provider, 'unread'
    FROM landed_files
    ANTI JOIN readable_files USING (file_path)
    ANTI JOIN (
        SELECT pull_id, page_no FROM landed_files JOIN readable_files USING (file_path) WHERE channel = 'feed'
    ) USING (pull_id, page_no)
    WHERE channel = 'feed' AND entity = 'property' AND (landed_at AT TIME ZONE 'UTC')::DATE = DATE '2024-01-30'
), judged AS (
    SELECT
        provider,
        count(*) FILTER (what = 'source') AS source_count,
        count(*) FILTER (what = 'missing') AS missing,
        count(*) FILTER (what = 'no_photos') AS no_photos,
        count(*) FILTER (what = 'orphan') AS orphan_agents,
        count(*) FILTER (what = 'announced') AS event_listings,
        count(*) FILTER (what = 'events_missing') AS events_missing,
        count(*) FILTER (what = 'events_surplus') AS events_surplus,
        count(*) FILTER (what = 'unread') AS unread_pages,
        least(source_count, event_listings) > 0 AND missing + no_photos + orphan_agents + unread_pages = 0 AS passed
    FROM providers
    LEFT JOIN counted USING (provider)
    GROUP BY provider
)
SELECT * FROM judged
UNION ALL
SELECT 'ALL', sum(COLUMNS(* EXCLUDE (provider, passed)))::BIGINT, bool_and(passed) FROM judged
