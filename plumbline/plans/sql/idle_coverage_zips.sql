SELECT zip_code, count(document_id) AS documents
FROM (SELECT DISTINCT place_name AS zip_code FROM places WHERE kind = 'zip' AND is_enabled)
LEFT JOIN flat_documents USING (zip_code)
WHERE zip_code <> ''
GROUP BY zip_code
HAVING bool_or(is_indexed) IS NOT TRUE
