-- The settled listings with what, if anything, went wrong in processing.
SELECT
    provider, listing_id, city,
    concat_ws(',',
        if(is_app_primary IS NULL, 'is_app_primary', NULL),
        if(mapper_timestamp IS NULL, 'mapper_timestamp', NULL),
        if(enrichment_timestamp IS NULL, 'enrichment_timestamp', NULL),
        if(duplicate_cleaner_timestamp IS NULL, 'duplicate_cleaner_timestamp', NULL)
    ) AS marks,
    CASE
        WHEN touched IS NULL THEN 'missing'
        WHEN place_name IS NULL THEN 'unknown_city'
        WHEN marks <> '' THEN 'broken'
    END AS outcome
FROM settled_mirror
LEFT JOIN (
    SELECT * FROM tracking_rows WHERE touched
    QUALIFY row_number() OVER (
        PARTITION BY provider, listing_id ORDER BY last_update_date DESC NULLS LAST
    ) = 1
) USING (provider, listing_id)
LEFT JOIN city_entries ON place_name = city
