SELECT
    provider,
    CASE
        WHEN d.document_id IS NULL THEN 'not_served'
        WHEN coalesce(d.external_id, '') = '' THEN 'no_external_id'
        WHEN p.prices IS NULL THEN 'no_prediction'
        WHEN p.prices = 0 THEN 'no_price'
        ELSE 'predicted'
    END AS outcome,
    count(*) AS listings
FROM last_envelopes e
LEFT JOIN newest_documents d USING (provider, listing_id)
LEFT JOIN (
    SELECT external_id, count(price_prediction.price) AS prices FROM offer_predictions GROUP BY ALL
) p USING (external_id)
WHERE e.outcome = 'accepted'
GROUP BY ALL
