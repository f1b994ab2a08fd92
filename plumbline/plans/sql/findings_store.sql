WITH seen AS (
    SELECT *
    FROM (SELECT *, unnest(['2024-01-30', '2024-01-31']) AS run_id FROM fact_listings)
    WHERE provider <> '' AND mlsid <> '' AND dw_update_time < (run_id || ' 00:00:00Z')::TIMESTAMPTZ
    QUALIFY row_number() OVER (
        PARTITION BY run_id, provider, mlsid
        ORDER BY modificationtimestamp DESC NULLS LAST, dw_update_time DESC
    ) = 1
), held AS (
    SELECT
        run_id, provider,
        unnest([
            if(is_duplicated, 'duplicated', NULL),
            if(place_name IS NULL, 'city', NULL),
            if(zipcode IS NULL, 'zip', NULL),
            if(delivery_status = 200, NULL, 'delivery'),
            if(listingprice >= 30000, NULL, 'price'),
            if(housetype = 'UNSUPPORTED', 'house_type', NULL),
            if(is_filter, 'filtered', NULL),
            if(house_status IN ('Active', 'Pending'), NULL, 'status')
        ]) AS reason
    FROM seen
    LEFT JOIN city_entries ON place_name = city
)
SELECT
    run_id, coalesce(h.reason, 'ALL') AS reason, coalesce(h.provider, 'ALL') AS provider,
    count(*) AS findings
FROM held h
WHERE h.reason IS NOT NULL
GROUP BY run_id, ROLLUP (h.reason, h.provider)
