WITH listings AS (
    SELECT *, TIMESTAMPTZ '2024-01-30 19:00:00Z' AS cut_off FROM judged_mirror
)
SELECT
    provider, count(listing_id) AS listings, count(*) FILTER (l.on_market) AS on_market,
    count(*) FILTER (eligible_v1) AS eligible,
    count(attributes) FILTER (eligible_v1) AS with_attributes,
    count(*) FILTER (eligible_v1 AND mls_update_date < cut_off) AS settled,
    count(*) FILTER (
        eligible_v1 AND mls_update_date < cut_off
        AND mls_update_date > TIMESTAMPTZ '2024-01-30 00:00:00Z'
    ) AS last_day,
    count(*) FILTER (
        eligible_v1 AND last_update_date < cut_off
        AND last_update_date > TIMESTAMPTZ '2023-08-04 00:00:00Z'
    ) AS last_180_days
FROM providers
LEFT JOIN listings l USING (provider)
GROUP BY provider
