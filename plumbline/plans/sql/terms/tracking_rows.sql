-- The tracking rows of listings.
SELECT
    *,
    property_id AS listing_id,
    is_app_primary IS NOT NULL OR duplicate_type IS NOT NULL OR coalesce(
        mapper_timestamp, basic_filter_timestamp, normalizer_timestamp, mark_filter_timestamp,
        enrichment_timestamp, duplicate_cleaner_timestamp
    ) IS NOT NULL AS touched
FROM metadata_tracking
WHERE provider <> '' AND property_id <> ''
