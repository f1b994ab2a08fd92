WITH stamped AS (
    SELECT provider, property_id AS listing_id, 'mapped' AS stage FROM metadata_tracking
    WHERE mapper_timestamp IS NOT NULL
    UNION
    SELECT provider, property_id, 'normalized' FROM metadata_tracking WHERE normalizer_timestamp IS NOT NULL
), kept AS (
    SELECT provider, property_id, stage FROM stage_records WHERE stage IN ('mapped', 'normalized')
)
SELECT *
FROM (
    SELECT *, 'missing' AS outcome FROM (FROM stamped EXCEPT FROM kept)
    UNION ALL
    SELECT *, 'surplus' FROM (FROM kept EXCEPT FROM stamped)
)
WHERE provider <> '' AND listing_id <> ''
