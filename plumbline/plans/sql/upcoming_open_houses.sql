SELECT
    provider, listing_id, count(*)::INT AS event_count, sum(copies - 1)::BIGINT AS repeats,
    list(
        struct_pack(fromdate, todate, fromtime, totime)
        ORDER BY starts_at NULLS LAST, fromdate NULLS FIRST, todate NULLS FIRST,
            fromtime NULLS FIRST, totime NULLS FIRST
    ) AS events
FROM (
    SELECT provider, listing_id, fromdate, todate, fromtime, totime, starts_at, count(*) AS copies
    FROM upcoming_events GROUP BY ALL
)
GROUP BY provider, listing_id
