-- The readable XML feed pages, split into fields. With no XML parser at hand, a page counts as
-- well-formed if its root element is closed.
SELECT
    * EXCLUDE (payload),
    TRY_CAST(regexp_extract(payload, '<COUNT Records="(-?\d+)"', 1) AS BIGINT) AS declared_total,
    [
        regexp_replace(regexp_replace(line, '^\t', ''), '\t$', '')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&apos;', '''').replace('&amp;', '&').string_split(chr(9))
        FOR line IN regexp_extract_all(payload, '<(?:COLUMNS|DATA)>([^<]*)<', 1)
    ] AS lines
FROM landed_files
WHERE channel = 'feed' AND file_format = 'xml'
    AND regexp_matches(payload, '</RETS>\s*$') AND contains(payload, '<COLUMNS>')
