-- Every value, at any depth, in the records of the warehouse, the raw files and the JSON listing feeds.
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, *
    FROM (
        SELECT
            'warehouse' AS source, provider, mlsid, modificationtimestamp, dw_update_time AS seen_at,
            if(json_valid(rawjson), rawjson, NULL)::JSON AS doc
        FROM fact_listings
        UNION ALL SELECT 'raw', provider, NULL, NULL, landed_at, envelope FROM envelopes
        UNION ALL SELECT 'feed', provider, NULL, NULL, landed_at, r FROM json_records WHERE entity = 'property'
    )
    WHERE json_type(doc) = 'OBJECT'
), nodes AS (
    SELECT record_id, '$' AS path, []::BIGINT[] AS places, doc AS node FROM records
    UNION ALL
    SELECT record_id, path || coalesce('.' || names[place], '[]'), list_append(places, place), children[place]
    FROM (
        SELECT
            record_id, path, places, json_keys(node) AS names,
            if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children,
            generate_subscripts(children, 1) AS place
        FROM nodes
        WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
    WHERE list_contains(names[place + 1:], names[place]) IS NOT TRUE
)
SELECT
    * EXCLUDE (doc),
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(coalesce(json_type(node), 'NULL'))
    END AS json_type
FROM nodes
JOIN records USING (record_id)
WHERE path <> '$'
