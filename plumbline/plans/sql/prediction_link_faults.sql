SELECT *
FROM (
    SELECT
        document_id, listing_id, external_id, price,
        CASE
            WHEN coalesce(listing_id, '') = '' THEN 'no_listing_id'
            WHEN coalesce(external_id, '') = '' THEN 'no_external_id'
            WHEN coalesce(price, 0) = 0 THEN 'no_price'
            WHEN NOT EXISTS (SELECT 1 FROM offer_predictions p WHERE p.external_id = d.external_id)
                THEN 'no_prediction'
        END AS fault
    FROM flat_documents d
    WHERE on_market AND has_offer_prediction AND is_recent
)
WHERE fault IS NOT NULL
