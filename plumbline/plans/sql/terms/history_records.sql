-- The typed records of history pulls.
SELECT
    file_path, record_no, provider, feed_class,
    f[list_position(header, 'ListingId')] AS listing_id,
    f[list_position(header, 'County')] AS county,
    f[list_position(header, 'Origin')] AS origin,
    f[list_position(header, 'AddressNumber')] AS address_number,
    TRY_CAST(regexp_extract(f[list_position(header, 'AskingPrice')], '^-?\d+(\.\d+)?$') AS DOUBLE)
        AS price,
    TRY_CAST(
        regexp_extract(f[list_position(header, 'UpdateDate')], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$')
        AS TIMESTAMPTZ
    ) AS updated_at,
    coalesce(f[list_position(header, 'Status')], '')
        IN ('SOLD', 'EXPIRED', 'WITHDRAWN', 'CANCELLED', 'HOLD', 'DELETED', 'RENTED') AS is_off
FROM xml_records
WHERE entity = 'history'
