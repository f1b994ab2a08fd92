-- The latest mirror versions with the first rule that they fail.
SELECT
    m.*,
    lower(coalesce(nullif(property_sub_type, ''), property_type)) AS home_type,
    CASE
        WHEN (mls_update_date > TIMESTAMPTZ '2017-01-01 00:00:00Z') IS NOT TRUE THEN 'date'
        WHEN coalesce(display_address, '') = '' THEN 'address'
        WHEN coalesce(street_number, '') IN ('', ' ', '0') THEN 'street_number'
        WHEN coalesce(listing_price, 0) < 30000 THEN 'price'
        WHEN state IS DISTINCT FROM 'CA' THEN 'state'
        WHEN coalesce(lower(office_name), 'inhouse') IN ('inhouse', 'inhouse, inc.') THEN 'office'
        WHEN is_residential_lease = 'Y' THEN 'lease'
        WHEN (
            list_contains(p.multi_types, home_type)
            OR list_contains(p.single_types, home_type)
                AND (total_bedrooms > 0 OR total_bathrooms > 0)
        ) IS NOT TRUE THEN 'type'
        WHEN len(p.excluded_origins) > 0 AND (
            originatingsystemname IS NULL
            OR list_contains(p.excluded_origins, lower(originatingsystemname))
        ) THEN 'origin'
    END AS failed_rule,
    list_contains(p.statuses_v2, listing_status) IS TRUE AS on_market,
    failed_rule IS NULL AND list_contains(p.statuses_v1, listing_status) IS TRUE AS eligible_v1,
    failed_rule IS NULL AND on_market AS eligible_v2
FROM latest_mirror m
LEFT JOIN providers p USING (provider)
