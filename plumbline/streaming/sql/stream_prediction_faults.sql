SELECT
    updated_day, count(*) AS checked,
    count(*) FILTER (unpriced) AS no_price,
    count(*) FILTER (bad_curve) AS curve_faults,
    count(*) FILTER (unpriced OR bad_curve) / count(*) AS fault_rate
FROM (
    SELECT
        (to_timestamp(updated_at) AT TIME ZONE 'UTC')::DATE AS updated_day,
        coalesce(price_prediction.price, 0) <= 0 AS unpriced,
        len(bad_amounts || bad_chances) > 0 AS bad_curve
    FROM judged_curves
    WHERE updated_at IS NOT NULL
)
GROUP BY ALL
