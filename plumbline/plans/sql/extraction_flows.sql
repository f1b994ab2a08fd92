WITH marks AS (
    SELECT provider, max(mls_update_date) AS changed, max(last_update_date) AS loaded
    FROM stage_records WHERE stage = 'mapped' GROUP BY provider
), taken AS (
    SELECT
        unnest([
            if(mls_update_date > coalesce(changed, '-infinity'), 'UPDATED', NULL),
            if(last_update_date > coalesce(loaded, '-infinity'), 'MISSED', NULL),
            if(on_market, 'ON_MARKET', 'OFF_MARKET')
        ]) AS flow,
        provider, listing_id
    FROM judged_mirror
    LEFT JOIN marks USING (provider)
)
SELECT *, if(flow = 'OFF_MARKET', 'LOW', 'HIGH') AS priority FROM taken WHERE flow IS NOT NULL
