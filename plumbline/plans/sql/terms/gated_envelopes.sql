-- The typed envelopes with the outcome of their provider's gates.
WITH own_names AS (
    SELECT provider, unnest(field_map, recursive := true) FROM providers
), standard AS (
    SELECT e.file_path, e.record_no, map(list(e.field), list(v.text)) AS data
    FROM (
        SELECT *, unnest([
            'property_id', 'display_address', 'city', 'state', 'zip_code', 'listing_price',
            'listing_status', 'property_type', 'property_sub_type', 'mls_update_date'
        ]) AS field
        FROM envelopes
    ) e
    LEFT JOIN own_names n USING (provider, field)
    LEFT JOIN envelope_values v ON v.file_path = e.file_path AND v.record_no = e.record_no
        AND v.name = lower(coalesce(n.own_name, e.field))
    GROUP BY ALL
), broken AS (
    SELECT
        e.file_path, e.record_no,
        string_agg(DISTINCT r.field, ',' ORDER BY r.field) FILTER (r.gate = 'basic') AS basic,
        string_agg(DISTINCT r.field, ',' ORDER BY r.field) FILTER (r.gate = 'mark') AS mark
    FROM envelopes e
    JOIN (SELECT provider, unnest(gates, max_depth := 2) FROM providers) r USING (provider)
    LEFT JOIN own_names n USING (provider, field)
    LEFT JOIN envelope_values v ON v.file_path = e.file_path AND v.record_no = e.record_no
        AND v.name = lower(coalesce(n.own_name, r.field))
    WHERE coalesce(v.text, '') = ''
        OR NOT list_contains(r.allowed, lower(v.text))
        OR coalesce(TRY_CAST(regexp_extract(v.text, '^-?\d+(\.\d+)?$') AS DOUBLE), '-inf') < r.minimum
        OR NOT regexp_full_match(lower(v.text), r.pattern)
    GROUP BY ALL
)
SELECT
    file_path, record_no, provider, landed_day, envelope ->> '$.meta.flow' AS flow,
    data['property_id'] AS listing_id, data['display_address'] AS display_address,
    data['city'] AS city, data['state'] AS state, data['zip_code'] AS zip_code,
    TRY_CAST(regexp_extract(data['listing_price'], '^-?\d+(\.\d+)?$') AS DECIMAL(18, 2))
        AS listing_price,
    data['listing_status'] AS listing_status, data['property_type'] AS property_type,
    data['property_sub_type'] AS property_sub_type,
    TRY_CAST(
        regexp_extract(data['mls_update_date'], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ
    ) AS mls_update_date,
    landed_at, is_real,
    CASE WHEN basic IS NOT NULL THEN 'rejected_basic'
        WHEN mark IS NOT NULL THEN 'rejected_mark' ELSE 'accepted' END AS outcome,
    coalesce(basic, mark) AS broken_fields
FROM envelopes
JOIN standard USING (file_path, record_no)
LEFT JOIN broken USING (file_path, record_no)
