-- The readable JSON feed pages.
SELECT
    * EXCLUDE (payload, doc),
    TRY_CAST(regexp_extract(doc ->> '$."@odata.count"', '^-?\d+$') AS BIGINT) AS declared_total,
    json_extract(doc, '$.value[*]') AS elements
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM landed_files)
WHERE channel = 'feed' AND file_format = 'json'
    AND json_type(doc, '$.value') = 'ARRAY' AND (doc ->> 'Message') IS NULL
