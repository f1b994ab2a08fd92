WITH RECURSIVE links AS (
    SELECT [a.provider, a.listing_id] AS one, [b.provider, b.listing_id] AS other
    FROM latest_facts a
    JOIN latest_facts b ON b.provider = a.primary_provider AND b.listing_id = a.primary_listing_id
    WHERE a.is_duplicated
    UNION
    SELECT [provider, listing_id], min([provider, listing_id]) OVER (PARTITION BY hash_address_string)
    FROM latest_facts
    WHERE hash_address_string <> ''
), both_ways AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reach AS (
    SELECT one AS member, one AS smaller FROM both_ways
    UNION
    SELECT l.other, r.smaller FROM reach r JOIN both_ways l ON l.one = r.member
    WHERE r.smaller < l.other
)
SELECT
    provider, listing_id, smallest[1] AS group_provider, smallest[2] AS group_listing_id,
    count(*) OVER home AS members, count(*) FILTER (NOT is_duplicated) OVER home AS primaries,
    CASE primaries WHEN 0 THEN 'no_primary' WHEN 1 THEN 'ok' ELSE 'several_primaries' END AS verdict
FROM latest_facts
JOIN (SELECT member, min(smaller) AS smallest FROM reach GROUP BY member)
    ON member = [provider, listing_id]
WINDOW home AS (PARTITION BY smallest)
QUALIFY members > 1
