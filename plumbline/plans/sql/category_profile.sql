WITH records AS (
    SELECT
        provider, mlsid, coalesce(doc ->> 'MlsStatus', '') AS mls_status,
        coalesce(doc ->> 'PropertyType', '') AS property_type,
        coalesce(doc ->> 'PropertySubType', '') AS subtype
    FROM stored_records
), profiles AS (
    SELECT provider, 'type_subtype' AS profile, 'ALL' AS mls_status, property_type, subtype, mlsid
    FROM records
    UNION ALL SELECT provider, 'status', mls_status, 'ALL', 'ALL', mlsid FROM records
    UNION ALL SELECT provider, 'subtype', 'ALL', 'ALL', subtype, mlsid FROM records
)
SELECT * EXCLUDE (mlsid), count(*) AS listings, min(mlsid) AS first_id FROM profiles GROUP BY ALL
