-- One row per DATA row that is not rejected, with its fields in list f.
SELECT * EXCLUDE (texts), [nullif(text, '') FOR text IN texts] AS f
FROM (
    SELECT
        * EXCLUDE (lines), lines[1] AS header,
        generate_subscripts(lines[2:], 1)::INT AS record_no, unnest(lines[2:]) AS texts
    FROM xml_pages
)
WHERE CASE entity
    WHEN 'property' THEN len(texts) >= if(feed_class = 'income', 16, 13)
    WHEN 'agent' THEN len(texts) >= 5
    ELSE len(texts) = len(header)
END
