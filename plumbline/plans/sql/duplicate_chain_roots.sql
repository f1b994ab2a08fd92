-- Walks backwards from every chain's end, so the duplicates never reached are those in cycles.
WITH RECURSIVE duplicates AS (
    SELECT provider, listing_id, primary_provider, primary_listing_id
    FROM latest_facts WHERE is_duplicated
), walk AS (
    SELECT
        d.provider, d.listing_id, d.primary_provider AS end_provider, d.primary_listing_id AS end_id,
        1 AS steps
    FROM duplicates d
    ANTI JOIN duplicates t ON t.provider = d.primary_provider AND t.listing_id = d.primary_listing_id
    UNION ALL
    SELECT d.provider, d.listing_id, w.end_provider, w.end_id, w.steps + 1
    FROM duplicates d
    JOIN walk w ON w.provider = d.primary_provider AND w.listing_id = d.primary_listing_id
)
SELECT
    d.provider, d.listing_id,
    CASE WHEN w.steps IS NULL THEN 'cycle'
        WHEN r.provider IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome,
    r.provider AS root_provider, r.listing_id AS root_listing_id,
    if(outcome = 'resolved', w.steps, NULL) AS hops,
    if(outcome = 'resolved', s.document_id IS NOT NULL, NULL) AS root_served
FROM duplicates d
LEFT JOIN walk w USING (provider, listing_id)
LEFT JOIN latest_facts r ON r.provider = w.end_provider AND r.listing_id = w.end_id
LEFT JOIN newest_indexed s ON s.provider = r.provider AND s.listing_id = r.listing_id
