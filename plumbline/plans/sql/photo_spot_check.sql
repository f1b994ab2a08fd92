SELECT * EXCLUDE (updated_at)
FROM photo_drifts
WHERE updated_at >= epoch(TIMESTAMP '2024-01-30') AND outcome NOT IN ('match', 'target_only')
