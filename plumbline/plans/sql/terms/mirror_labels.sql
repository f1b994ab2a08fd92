-- Settled and live listings, labelled by where they are.
SELECT
    provider, listing_id,
    CASE
        WHEN m.eligible_v1 IS NULL THEN 'surplus'
        WHEN d.live > 0 THEN 'matched'
        WHEN NOT t.is_app_primary THEN 'masked'
        ELSE 'missing'
    END AS outcome,
    coalesce(d.live, 0) AS documents
FROM settled_mirror m
LEFT JOIN latest_tracking t USING (provider, listing_id)
FULL JOIN (
    SELECT provider, listing_id, count(*) AS live
    FROM flat_documents WHERE has_key AND on_market AND not_own GROUP BY ALL
) d USING (provider, listing_id)
