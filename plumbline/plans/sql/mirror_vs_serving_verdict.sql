SELECT
    provider,
    count(*) FILTER (outcome <> 'surplus') AS source_count,
    count(*) FILTER (outcome = 'matched') AS matched,
    count(*) FILTER (outcome = 'masked') AS masked,
    count(*) FILTER (outcome = 'missing') AS missing,
    count(*) FILTER (outcome = 'surplus') AS surplus,
    coalesce(any_value(without_id), 0) AS keyless,
    coalesce(sum(documents - 1) FILTER (documents > 1), 0)::BIGINT AS duplicates,
    CASE
        WHEN keyless > 0 OR source_count = 0 OR missing > 500 OR surplus > 500 THEN 'fail'
        WHEN missing + surplus > 0 THEN 'warn'
        ELSE 'pass'
    END AS verdict
FROM providers
LEFT JOIN mirror_labels USING (provider)
LEFT JOIN (
    SELECT provider, count(*) AS without_id
    FROM flat_documents WHERE on_market AND not_own AND NOT has_key GROUP BY ALL
) USING (provider)
GROUP BY provider
