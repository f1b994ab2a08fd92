-- The standard gates, spelled out rule by rule.
WITH records AS (
    SELECT
        provider, listing_id, if(json_valid(rawjson), rawjson, NULL)::JSON AS doc,
        list_reverse([lower(name) FOR name IN json_keys(doc)]) AS names,
        list_reverse([coalesce(node, 'null'::JSON) FOR node IN json_extract(doc, '$.*')]) AS nodes
    FROM latest_facts
), fields AS (
    SELECT
        provider, listing_id, json_type(doc) IS DISTINCT FROM 'OBJECT' AS unreadable,
        nodes[list_position(names, 'listingid')] AS id,
        nodes[list_position(names, 'stateorprovince')] AS state,
        nodes[list_position(names, 'originallistprice')] AS price,
        nodes[list_position(names, 'unparsedaddress')] AS address,
        nodes[list_position(names, 'propertysubtype')] AS subtype,
        nodes[list_position(names, 'heating')] AS heating,
        nodes[list_position(names, 'parking')] AS parking,
        if(json_type(price) SIMILAR TO 'U?BIGINT|DOUBLE', TRY_CAST(price AS DOUBLE), NULL) AS amount,
        json_type(parking, '$.Spaces') AS spaces_type,
        if(spaces_type SIMILAR TO 'U?BIGINT|DOUBLE', TRY_CAST(parking -> 'Spaces' AS DOUBLE), NULL) AS spaces
    FROM records
), breaches AS (
    SELECT provider, listing_id, string_split(unnest(if(unreadable, ['basic  unreadable'], [
        if(id IS NULL, 'basic /listingid required', NULL),
        if(state IS NULL, 'basic /stateorprovince required', NULL),
        if(lower(state::VARCHAR) <> '"ca"', 'basic /stateorprovince enum', NULL),
        if(price IS NULL, 'basic /originallistprice required', NULL),
        if(price IS NOT NULL AND amount IS NULL, 'basic /originallistprice type', NULL),
        if(amount < 30000, 'basic /originallistprice minimum', NULL),
        if(amount > 5000000, 'basic /originallistprice maximum', NULL),
        if(address IS NULL, 'mark /unparsedaddress required', NULL),
        if(json_type(address) <> 'VARCHAR', 'mark /unparsedaddress type', NULL),
        if(regexp_matches(address::VARCHAR, '^"[^1-9]'), 'mark /unparsedaddress pattern', NULL),
        if(subtype::VARCHAR NOT SIMILAR TO 'null|".+"', 'mark /propertysubtype anyOf', NULL),
        if(json_type(heating) <> 'ARRAY', 'mark /heating type', NULL),
        if(json_type(parking) <> 'OBJECT', 'mark /parking type', NULL),
        if(json_type(parking) = 'OBJECT' AND spaces_type IS NULL, 'mark /parking/Spaces required', NULL),
        if(spaces_type IS NOT NULL AND (spaces % 1 = 0) IS NOT TRUE, 'mark /parking/Spaces type', NULL),
        if(spaces > 2, 'mark /parking/Spaces maximum', NULL)
    ] || coalesce([
        if(item::VARCHAR = '"Stove"', NULL, 'mark /heating/' || (place - 1) || ' enum')
        FOR item, place IN json_extract(heating, '$[*]')
    ], []))), ' ') AS breach
    FROM fields
)
SELECT provider, listing_id, breach[1] AS gate, breach[2] AS path, breach[3] AS keyword
FROM breaches
WHERE breach IS NOT NULL
QUALIFY gate = min(gate) OVER (PARTITION BY provider, listing_id)
