-- The documents shown in each region that has a portal file.
SELECT r.region_type, r.region_key, d.*
FROM (SELECT DISTINCT region_type, region_key FROM landed_files WHERE channel = 'portal') r
JOIN flat_documents d ON r.region_key = CASE r.region_type
    WHEN 'county' THEN d.county WHEN 'city' THEN d.area_key WHEN 'zip_code' THEN d.zip_code
END
WHERE d.to_index AND d.is_off IS NOT TRUE
