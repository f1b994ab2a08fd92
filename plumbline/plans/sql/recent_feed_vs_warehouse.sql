SELECT
    provider, listing_id, 'missing' AS outcome,
    CASE
        WHEN hold_backs IS NULL THEN 'not_in_warehouse'
        WHEN len(hold_backs) = 0 THEN 'unexplained'
        ELSE array_to_string(hold_backs, ',')
    END AS reasons
FROM (SELECT provider, listing_id FROM recent_records EXCEPT SELECT * FROM recent_facts)
LEFT JOIN explained_facts USING (provider, listing_id)
UNION ALL
SELECT *, 'surplus', NULL
FROM (SELECT * FROM recent_facts EXCEPT SELECT provider, listing_id FROM recent_records)
