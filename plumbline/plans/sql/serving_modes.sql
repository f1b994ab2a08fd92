SELECT
    coalesce(provider, '') AS provider, count(*) AS documents,
    count(*) FILTER (is_indexed) AS indexed,
    count(*) FILTER (d.on_market AND not_own) AS on_market,
    count(*) FILTER (is_off AND disclosed AND list_date >= epoch(TIMESTAMP '2023-01-31'))
        AS off_market,
    count(*) FILTER (is_off IS NOT TRUE AND to_index) AS regional,
    count(*) FILTER (is_off IS NOT TRUE AND disclosed AND not_own AND has_open_house) AS with_events,
    count(*) FILTER (status IN ('ACTIVE', 'CONTINGENT', 'PENDING') AND disclosed AND is_recent)
        AS predictable,
    count(*) FILTER (d.on_market AND has_offer_prediction AND is_recent) AS predicted
FROM flat_documents d
GROUP BY ALL
