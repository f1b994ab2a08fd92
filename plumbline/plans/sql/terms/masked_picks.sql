-- One stored record per provider and subtype, with its masked id and address.
SELECT
    provider,
    doc ->> 'PropertySubType' AS subtype,
    'Test' || (doc ->> 'ListingId') AS listing_id,
    doc ->> 'UnparsedAddress' AS plain_address,
    CASE
        WHEN NOT regexp_matches(plain_address, '[0-9]') THEN plain_address
        WHEN contains(plain_address, ' ') THEN '0000' || plain_address[instr(plain_address, ' '):]
        WHEN plain_address IS NOT NULL THEN '0000'
    END AS address,
    doc
FROM stored_records
WHERE (doc ->> 'PropertySubType') <> ''
QUALIFY row_number() OVER (PARTITION BY provider, doc ->> 'PropertySubType' ORDER BY mlsid) = 1
