SELECT
    provider, listing_id, served AS documents,
    if(hold_backs IS NULL, 'not_in_warehouse', coalesce(hold_backs[1], 'unexplained')) AS reason,
    if(reason = 'duplicated', f.primary_listing_id, NULL) AS primary_listing_id
FROM (
    SELECT provider, listing_id, count(*) AS served
    FROM flat_documents
    WHERE has_key AND is_indexed AND list_date >= epoch(TIMESTAMP '2020-01-01')
    GROUP BY ALL
)
LEFT JOIN explained_facts f USING (provider, listing_id)
WHERE servable IS NOT TRUE
