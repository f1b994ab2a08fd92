-- The upcoming open-house rows of eligible listings.
SELECT m.listing_id, e.*
FROM mirror_events e
JOIN judged_mirror m ON m.provider = e.provider AND m.display_mlsnumber = e.mlnumber
WHERE m.eligible_v2 AND e.ends_at > TIMESTAMP '2024-01-29'
