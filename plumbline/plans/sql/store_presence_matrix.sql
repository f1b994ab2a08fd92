SELECT
    provider, m.eligible_v1 IS TRUE AS in_mirror, f.publishable IS TRUE AS in_warehouse,
    d.is_indexed IS TRUE AS in_serving, count(*) AS listings, min(listing_id) AS first_id
FROM judged_mirror m
FULL JOIN latest_facts f USING (provider, listing_id)
FULL JOIN newest_indexed d USING (provider, listing_id)
WHERE m.eligible_v1 OR f.publishable OR d.is_indexed
GROUP BY ALL
