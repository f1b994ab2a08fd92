SELECT
    *,
    CASE
        WHEN length(city) <= 3 THEN 'too_short'
        WHEN regexp_matches(city, '[0-9]') AND lower(city) <> '29 palms' THEN 'has_digit'
        WHEN regexp_matches(lower(city), 'out of area|outside area|other') THEN 'placeholder'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT provider, coalesce(city, '') AS city, count(*) AS listings
    FROM latest_mirror WHERE listing_price > 30000 GROUP BY ALL
)
