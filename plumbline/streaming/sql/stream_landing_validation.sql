SELECT
    coalesce(provider, '') AS provider, landed_day,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected_basic') AS rejected_basic,
    count(*) FILTER (outcome = 'rejected_mark') AS rejected_mark
FROM gated_envelopes
WHERE is_real
GROUP BY ALL
