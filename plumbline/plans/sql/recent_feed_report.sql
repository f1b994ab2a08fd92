WITH fates AS (
    SELECT
        unnest([provider, 'ALL']) AS provider,
        CASE
            WHEN r.listing_id IS NOT NULL THEN 'aligned'
            WHEN hold_backs IS NULL THEN 'not_in_warehouse'
            ELSE coalesce(hold_backs[1], 'unexplained')
        END AS outcome
    FROM (SELECT DISTINCT provider, listing_id FROM recent_records)
    LEFT JOIN recent_facts r USING (provider, listing_id)
    LEFT JOIN explained_facts USING (provider, listing_id)
)
SELECT
    provider, outcome, count(*) AS listings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share_pct
FROM fates
GROUP BY provider, outcome
