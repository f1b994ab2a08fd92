SELECT
    provider,
    CASE
        WHEN coalesce(price, '-inf') < feed_scope.min_price THEN 'price'
        WHEN photo_count < feed_scope.min_photos THEN 'photos'
        WHEN NOT list_has_any(feed_scope.statuses, [status]) THEN 'status'
        WHEN NOT list_has_any(feed_scope.property_types, [property_type]) THEN 'type'
        WHEN NOT list_has_any(feed_scope.origins, [origin]) THEN 'origin'
        WHEN comparable THEN 'kept'
        ELSE 'not_comparable'
    END AS outcome,
    count(*) AS records, count(DISTINCT listing_id) AS listings
FROM listing_records
LEFT JOIN providers USING (provider)
WHERE has_key
GROUP BY ALL
