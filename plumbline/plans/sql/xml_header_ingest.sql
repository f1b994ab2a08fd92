SELECT
    file_path, record_no, generate_subscripts(f, 1)::INT AS field_no, provider, entity,
    unnest(header) AS field_name, unnest(f) AS field_value
FROM xml_records
WHERE entity IN ('open_house', 'media', 'history')
