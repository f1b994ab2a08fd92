WITH announced AS (
    SELECT
        provider, listing_id, bool_or(starts_at IS NULL OR time_label IS NULL) AS faulty,
        list_sort(list(concat(starts_at::DATE, ' ', lower(time_label)))) AS wanted
    FROM (SELECT DISTINCT * FROM upcoming_events)
    GROUP BY ALL
), advertising AS (
    SELECT * FROM flat_documents
    WHERE has_key AND disclosed AND has_open_house AND is_off IS NOT TRUE AND not_own
    QUALIFY age = min(age) OVER (PARTITION BY provider, listing_id)
), served AS (
    SELECT
        provider, listing_id,
        list_sort([
            concat((epoch_ms(e.start_ms) - INTERVAL 8 HOUR)::DATE, ' ', lower(e.time_label))
            FOR e IN open_house
        ]) AS shown
    FROM advertising
    WHERE event_count > 0
)
SELECT
    provider, listing_id,
    coalesce(len(wanted), 0) AS source_events, coalesce(len(shown), 0) AS target_events,
    CASE
        WHEN NOT is_app_primary THEN 'masked'
        WHEN target_events < source_events THEN 'missing'
        WHEN target_events > source_events THEN 'surplus'
        WHEN faulty THEN 'faulty'
        WHEN wanted <> shown THEN 'wrong'
        ELSE 'match'
    END AS outcome
FROM announced
LEFT JOIN latest_tracking USING (provider, listing_id)
FULL JOIN served USING (provider, listing_id)
