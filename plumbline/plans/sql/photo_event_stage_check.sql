WITH current_events AS (
    SELECT
        *,
        (starts_at AT TIME ZONE 'UTC') - INTERVAL 8 HOUR AS opens,
        (ends_at AT TIME ZONE 'UTC') - INTERVAL 8 HOUR AS closes,
        epoch_ms(starts_at) || strftime(opens, ' %-I:%M')
            || if(strftime(opens, '%p') = strftime(closes, '%p'), '', strftime(opens, '%p'))
            || strftime(closes, '-%-I:%M%p') AS spelled
    FROM event_records
    QUALIFY row_number() OVER (
        PARTITION BY provider, listing_id, event_key ORDER BY landed_at DESC, file_path DESC, record_no DESC
    ) = 1
), wanted AS (
    SELECT provider, listing_id, 'photos' AS field, feed_photos::VARCHAR AS expected FROM feed_media_counts
    UNION ALL
    SELECT
        provider, listing_id, 'open_house',
        coalesce(string_agg(spelled, ',' ORDER BY spelled) FILTER (event_key <> ''), '')
    FROM current_events
    GROUP BY ALL
)
SELECT
    w.*,
    CASE field
        WHEN 'photos' THEN photo_count::VARCHAR
        ELSE coalesce(
            array_to_string(list_sort([concat(e.start_ms, ' ', upper(e.time_label)) FOR e IN open_house]), ','), ''
        )
    END AS actual
FROM wanted w
JOIN newest_documents USING (provider, listing_id)
WHERE expected <> actual
UNION ALL
SELECT DISTINCT provider, listing_id, 'missing', NULL, NULL
FROM wanted
ANTI JOIN newest_documents USING (provider, listing_id)
