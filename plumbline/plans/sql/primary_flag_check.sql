WITH counts AS (
    SELECT
        t.provider, t.listing_id, t.is_app_primary,
        count(*) FILTER (NOT d.is_off) AS live_documents, count(*) FILTER (d.is_off) AS off_documents
    FROM latest_tracking t
    LEFT JOIN flat_documents d ON d.provider = t.provider AND d.listing_id = t.listing_id
        AND d.disclosed AND d.list_date >= epoch(TIMESTAMP '2023-01-31')
    GROUP BY ALL
)
SELECT
    provider, listing_id,
    CASE is_app_primary WHEN true THEN 'primary_not_served'
        WHEN false THEN 'secondary_live' ELSE 'unknown_live' END AS outcome,
    live_documents, off_documents
FROM counts
WHERE if(is_app_primary, live_documents + off_documents = 0, live_documents > 0)
