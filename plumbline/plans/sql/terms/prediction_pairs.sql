-- Predictions with the asking price of their listing.
SELECT
    p.prediction_id, external_id, d.price AS asked_price,
    p.price_prediction.price AS predicted_price,
    predicted_price / asked_price::DOUBLE AS quotient,
    coalesce(TRY_CAST(quotient::VARCHAR AS DECIMAL(38, 3))::DOUBLE, quotient) AS ratio,
    d.address1 AS address, p.updated_at,
    len(bad_amounts || bad_chances) > 0 AS curve_fault
FROM judged_curves p
JOIN predicted_listings d USING (external_id)
