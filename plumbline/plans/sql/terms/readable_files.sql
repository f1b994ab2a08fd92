-- The readable landed files, with their number of records, rejected ones included.
SELECT file_path, len(elements) AS total FROM json_pages
UNION ALL
SELECT file_path, len(lines) - 1 FROM xml_pages
UNION ALL
SELECT file_path, json_array_length(doc)
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM landed_files)
WHERE channel = 'raw' AND json_type(doc) = 'ARRAY'
UNION ALL
SELECT file_path, len(regexp_extract_all(payload, '\n')) - ends_with(payload, chr(10))::INT
FROM landed_files
WHERE channel = 'portal' AND payload <> ''
