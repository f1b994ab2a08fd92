-- The newest checkable document per external id among those that claim a prediction.
SELECT *
FROM flat_documents
WHERE on_market AND has_offer_prediction AND is_recent
    AND listing_id <> '' AND external_id <> '' AND price <> 0
QUALIFY age = min(age) OVER (PARTITION BY external_id)
