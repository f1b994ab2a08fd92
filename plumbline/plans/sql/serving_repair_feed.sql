WITH wanted AS (
    SELECT provider, listing_id, upper(house_status) AS listing_status, listingprice AS price, delivered AS photo_count
    FROM latest_facts f JOIN fact_photo_counts USING (provider, listing_id)
    WHERE f.publishable
), kept AS (
    SELECT * FROM newest_indexed SEMI JOIN wanted USING (provider, listing_id)
), actions AS (
    SELECT
        provider, listing_id, coalesce(document_id, '') AS document_id,
        if(k.document_id IS NULL, 'insert', 'update') AS action, listing_status, w.price, w.photo_count
    FROM wanted w LEFT JOIN kept k USING (provider, listing_id)
    WHERE (listing_status, w.price, w.photo_count) IS DISTINCT FROM (k.status, k.price, k.photo_count)
    UNION ALL
    SELECT coalesce(provider, ''), coalesce(listing_id, ''), document_id, 'delete', NULL, NULL, NULL
    FROM flat_documents ANTI JOIN kept USING (document_id)
    WHERE is_indexed
)
SELECT *, greatest(count_if(action = 'insert') OVER own, count_if(action = 'delete') OVER own) <= 500 AS released
FROM actions
WINDOW own AS (PARTITION BY provider)
