WITH sightings AS (
    SELECT provider, property_id AS listing_id, 'mirror' AS store FROM mirror_properties
    UNION ALL SELECT provider, listing_id, 'raw' FROM gated_envelopes
    UNION ALL SELECT provider, property_id, stage FROM stage_records
        WHERE stage IN ('mapped', 'normalized')
    UNION ALL SELECT provider, property_id, 'tracking' FROM metadata_tracking
    UNION ALL SELECT provider, listing_id, 'serving' FROM flat_documents
)
SELECT
    provider, listing_id,
    bool_or(store = 'mirror') AS in_mirror, bool_or(store = 'raw') AS in_raw,
    bool_or(store = 'mapped') AS in_mapped, bool_or(store = 'normalized') AS in_normalized,
    bool_or(store = 'tracking') AS in_tracking, bool_or(store = 'serving') AS in_serving,
    ['mirror', 'raw', 'mapped', 'normalized', 'tracking', 'serving'][
        list_position([in_mirror, in_raw, in_mapped, in_normalized, in_tracking, in_serving], false)
    ] AS first_absent
FROM sightings
WHERE provider <> '' AND listing_id <> ''
GROUP BY provider, listing_id
