SELECT
    provider, listing_id,
    CASE
        WHEN list_contains(house_types.other, lower(written)) THEN 'other'
        WHEN list_contains(house_types.condo, lower(written)) THEN 'condo'
        WHEN list_contains(house_types.house, lower(written)) THEN 'house'
        WHEN list_contains(house_types.multifamily, lower(written)) THEN 'multifamily'
        WHEN list_contains(house_types.townhouse, lower(written)) THEN 'townhouse'
        ELSE written
    END AS house_type,
    if(house_type = 'multifamily', 'ri', 're') AS house_class,
    provider || '/' || listing_id || '/' || house_class AS stage_key
FROM (
    SELECT *, coalesce(nullif(property_sub_type, ''), nullif(property_type, '')) AS written
    FROM latest_mirror
)
LEFT JOIN providers USING (provider)
