WITH edges AS (
    SELECT place_id, place_name, unnest(geom) AS a, unnest(geom[2:] || geom[:1]) AS b
    FROM places
    WHERE kind = 'neighborhood' AND geo_level = 2 AND len(geom) >= 3
        AND list_count([corner.x + corner.y FOR corner IN geom]) = len(geom)
), level_edges AS (
    SELECT
        provider, listing_id, place_id, place_name, longitude, latitude, a, b, high,
        a.x + (b.x - a.x) * (latitude - a.y) / nullif(b.y - a.y, 0) AS crossing
    FROM latest_facts
    JOIN (SELECT *, least(a.y, b.y) AS low, greatest(a.y, b.y) AS high FROM edges)
        ON latitude >= low AND latitude <= high
), inside AS (
    SELECT provider, listing_id, place_id, place_name
    FROM level_edges
    GROUP BY provider, listing_id, place_id, place_name
    HAVING count(*) FILTER (crossing > longitude AND latitude < high) % 2 = 1
        AND NOT bool_or(coalesce(
            crossing = longitude, longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
        ))
)
SELECT
    provider, listing_id, count(i.place_id)::INT AS matches, min(i.place_id) AS place_id,
    first(place_name ORDER BY i.place_id) AS neighborhood
FROM latest_facts
LEFT JOIN inside i USING (provider, listing_id)
GROUP BY provider, listing_id
