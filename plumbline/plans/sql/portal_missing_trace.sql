WITH traced AS (
    SELECT
        region_type, region_key, listing_id, source_name, count(f.provider) AS warehouse_listings,
        flatten(list(f.hold_backs)) AS pooled
    FROM sampled_rows
    LEFT JOIN explained_facts f USING (listing_id)
    WHERE NOT is_found
    GROUP BY ALL
)
SELECT
    * EXCLUDE (pooled),
    if(warehouse_listings = 0, 'not_in_warehouse', coalesce(
        list_filter(
            ['duplicated', 'city', 'zip', 'delivery', 'price', 'house_type', 'filtered', 'status'],
            lambda candidate: list_contains(pooled, candidate)
        )[1],
        'unexplained'
    )) AS reason
FROM traced
