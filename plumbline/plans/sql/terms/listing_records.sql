-- The typed listing records of both feed formats.
WITH texts AS (
    SELECT
        * EXCLUDE (r),
        [r ->> 'LivingArea'] AS areas,
        json_extract_string(r, [
            'LotSizeSquareFeet', 'UnparsedAddress', 'ListPrice', 'City', 'ListingId', 'PhotosCount',
            'StateOrProvince', 'StandardStatus', 'HouseType', 'ModificationTimestamp', 'PostalCode',
            'ListAgentKeyNumeric', 'ListingAgentKeyNumeric', 'PropertyType', 'OriginatingSystemName'
        ]) AS v,
        json_array_length(r, '$.Media')::INT AS media
    FROM json_records WHERE entity = 'property'
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (f, header),
        if(feed_class = 'income', [coalesce(unit, '0') FOR unit IN f[:4]], f[:1]) AS areas,
        if(feed_class = 'income', f[5:16], f[2:13]) AS v
    FROM xml_records WHERE entity = 'property'
), numbers AS (
    SELECT
        *,
        [
            TRY_CAST(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE)
            FOR text IN [v[1], v[3]] || areas
        ] AS n
    FROM texts
)
SELECT
    file_path, record_no, provider, feed_class, file_format, landed_at, declared_total,
    if(len(n) = 3, n[3], n[3] + n[4] + n[5] + n[6]) AS living_area,
    n[1] AS lot_size, v[2] AS address, n[2] AS price, v[4] AS city, v[5] AS listing_id,
    TRY_CAST(regexp_extract(v[6], '^-?\d+$') AS INT) AS declared_photos,
    v[7] AS state, v[8] AS status, v[9] AS house_type,
    TRY_CAST(regexp_extract(v[10], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ) AS modified_at,
    v[11] AS zip_code, nullif(coalesce(v[13], v[12]), '') AS agent_key,
    v[14] AS property_type, v[15] AS origin,
    coalesce(nullif(media, 0), declared_photos, 0) AS photo_count,
    (provider <> '' AND listing_id <> '') IS TRUE AS has_key,
    (
        has_key
        AND coalesce(status, '') NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete')
        AND house_type IS DISTINCT FROM 'UNSUPPORTED' AND state = 'CA'
        AND price + lot_size + living_area IS NOT NULL AND zip_code || address IS NOT NULL
        AND NOT (file_format = 'json' AND regexp_matches(listing_id, '[CR]'))
    ) IS TRUE AS comparable
FROM numbers
