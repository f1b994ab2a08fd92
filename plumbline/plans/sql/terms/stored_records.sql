-- The readable provider records of open listings.
SELECT provider, mlsid, doc
FROM (SELECT *, if(json_valid(rawjson), rawjson, NULL)::JSON AS doc FROM latest_facts)
WHERE still_open AND (doc ->> 'ListingId') <> ''
