SELECT
    provider, listing_id, if(bool_and(has_key), 'repeated', 'keyless') AS problem,
    count(*) AS documents, count(DISTINCT status) AS statuses, count(DISTINCT zip_code) AS zips,
    arg_min(document_id, age) FILTER (has_key) AS keep_document_id
FROM (
    SELECT * REPLACE (coalesce(provider, '') AS provider, coalesce(listing_id, '') AS listing_id)
    FROM flat_documents
)
GROUP BY provider, listing_id
HAVING count(*) > 1 OR NOT bool_and(has_key)
