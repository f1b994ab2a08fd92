-- The live listings' photo counts against the mirror's.
SELECT
    provider, listing_id,
    d.updated_at,
    if(m.eligible_v2, coalesce(len(m.photos), 0), 0) AS source_photos,
    d.photo_count AS served_photos,
    CASE
        WHEN source_photos = 0 THEN 'target_only'
        WHEN served_photos = source_photos THEN 'match'
        WHEN served_photos = 0 THEN 'zero'
        WHEN served_photos < 3 AND source_photos > 2 THEN 'placeholder'
        WHEN served_photos > source_photos THEN 'surplus'
        ELSE 'missing'
    END AS outcome,
    source_photos IN (1, 2) AND source_photos <> served_photos AS low_source
FROM newest_live d
LEFT JOIN judged_mirror m USING (provider, listing_id)
