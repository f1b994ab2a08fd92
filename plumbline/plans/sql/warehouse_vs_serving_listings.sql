SELECT
    provider, listing_id,
    CASE WHEN serving_status IS NULL THEN 'missing'
        WHEN warehouse_status IS NULL THEN 'surplus' ELSE 'status' END AS outcome,
    warehouse_status, serving_status
FROM serving_pairs
WHERE upper(warehouse_status) IS DISTINCT FROM serving_status
