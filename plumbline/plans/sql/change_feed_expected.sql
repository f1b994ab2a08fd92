SELECT
    provider, subtype, listing_id, address, (doc ->> 'MlsStatus') || '_' || subtype AS tag,
    doc ->> 'MlsStatus' AS status, doc ->> 'StandardStatus' AS standard_status,
    doc ->> 'PropertyType' AS housetype, doc ->> 'StateOrProvince' AS state,
    doc ->> 'CountyOrParish' AS county, doc ->> 'City' AS city,
    doc ->> 'StreetDirPrefix' AS street_direction, doc ->> 'StreetSuffix' AS street_suffix,
    TRY_CAST(doc ->> 'OriginalListPrice' AS DOUBLE) AS listingprice,
    doc ->> 'OriginatingSystemName' AS origin, doc ->> 'ExpirationDate' AS expiration_date,
    '2024-01-31T00:00:00Z' AS changed_at
FROM masked_picks
