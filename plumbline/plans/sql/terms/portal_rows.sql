-- The lines of the portal's exports that have seven fields.
WITH lines AS (
    SELECT
        file_path, region_type, region_key, landed_at,
        generate_subscripts(string_split(payload, chr(10)), 1)::INT - 1 AS record_no,
        rtrim(unnest(string_split(payload, chr(10))), chr(13)) AS line
    FROM landed_files
    WHERE channel = 'portal'
), fields AS (
    SELECT
        *,
        [
            nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM lines
)
SELECT
    file_path, record_no, region_type, region_key, f[1] AS listing_id, f[2] AS source_name,
    f[3] AS property_type, f[4] AS address, f[5] AS city, f[6] AS zip_code,
    TRY_CAST(regexp_extract(f[7], '^-?\d+$') AS INT) AS days_on_market,
    CASE
        WHEN f[1] IS NULL THEN 'no_id'
        WHEN lower(f[3]) IN ('land', 'vacant land', 'farm', 'other') THEN 'excluded_type'
        WHEN region_type = 'zip_code' AND (f[6] = region_key) IS NOT TRUE THEN 'other_zip'
        ELSE 'kept'
    END AS outcome,
    landed_at
FROM fields
WHERE record_no > 0 AND len(f) = 7
