WITH flags AS (
    SELECT
        provider, listing_id,
        list_count([
            mapper_timestamp, basic_filter_timestamp, normalizer_timestamp, mark_filter_timestamp,
            enrichment_timestamp
        ]) < 5 AS null_stamp,
        NOT null_stamp AND NOT (
            basic_filter_timestamp BETWEEN mapper_timestamp AND normalizer_timestamp
            AND normalizer_timestamp <= mark_filter_timestamp
        ) AS out_of_order,
        normalizer_version || enrichment_version || basic_filter_version IS NULL AS null_version,
        t.last_update_date IS NULL
            OR (t.last_update_date * 1000 <= epoch_us(m.mls_update_date)) IS TRUE AS stale
    FROM latest_tracking t
    LEFT JOIN latest_mirror m USING (provider, listing_id)
)
SELECT * FROM flags WHERE null_stamp OR out_of_order OR null_version OR stale
