WITH listings AS (
    SELECT
        provider,
        m.attributes.additional_remarks IS NOT NULL AS remarked,
        remarked AND d.document_id IS NOT NULL AS is_served,
        remarked AND s.stage IS NOT NULL AS is_staged,
        s.additional_remarks IS NOT NULL AS kept_remarks
    FROM judged_mirror m
    LEFT JOIN newest_documents d USING (provider, listing_id)
    LEFT JOIN (SELECT * FROM latest_stages WHERE stage = 'staging') s USING (provider, listing_id)
    WHERE m.eligible_v2
)
SELECT
    provider, count(remarked) AS eligible, count(*) FILTER (remarked) AS with_remarks,
    count(*) FILTER (is_served) AS served,
    count(*) FILTER (is_staged AND kept_remarks) AS staged_with,
    count(*) FILTER (is_staged AND NOT kept_remarks) AS staged_without,
    count(*) FILTER (is_served AND kept_remarks) AS served_staged,
    served - served_staged AS served_not_staged, with_remarks > 0 AS passed
FROM providers
LEFT JOIN listings USING (provider)
GROUP BY provider
