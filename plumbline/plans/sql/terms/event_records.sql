-- The open-house records of both formats, read under their provider's own field names.
WITH own_names AS (
    SELECT
        provider,
        [
            coalesce([m.own_name FOR m IN field_map IF m.field = name][1], name)
            FOR name IN ['ListingId', 'OpenHouseKey', 'OpenHouseStartTime', 'OpenHouseEndTime']
        ] AS names
    FROM (SELECT DISTINCT provider FROM landed_files)
    LEFT JOIN providers USING (provider)
), texts AS (
    SELECT provider, landed_at, file_path, record_no, [(r ->> name) FOR name IN names] AS v
    FROM json_records LEFT JOIN own_names USING (provider) WHERE entity = 'open_house'
    UNION ALL
    SELECT provider, landed_at, file_path, record_no, [f[list_position(header, name)] FOR name IN names]
    FROM xml_records LEFT JOIN own_names USING (provider) WHERE entity = 'open_house'
)
SELECT
    * EXCLUDE (v), v[1] AS listing_id, v[2] AS event_key,
    TRY_CAST(regexp_extract(v[3], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ) AS starts_at,
    TRY_CAST(regexp_extract(v[4], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ) AS ends_at
FROM texts
WHERE provider <> '' AND listing_id <> ''
