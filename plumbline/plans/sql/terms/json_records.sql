-- One row per element of a JSON feed page.
SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS r
FROM json_pages
