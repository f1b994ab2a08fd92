WITH readable AS (
    SELECT file_path, pull_id, page_no, landed_at, declared_total, len(elements) AS records
    FROM json_pages
    UNION ALL
    SELECT p.file_path, p.pull_id, p.page_no, p.landed_at, p.declared_total, count(r.record_no)
    FROM xml_pages p LEFT JOIN xml_records r USING (file_path)
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY pull_id, page_no ORDER BY landed_at DESC, file_path DESC) = 1
            AS kept
    FROM readable
)
SELECT
    f.pull_id, count(*) AS files, count(*) FILTER (kept IS NULL) AS unreadable,
    count(*) FILTER (kept) AS pages, max(declared_total) FILTER (kept) AS declared,
    coalesce(sum(records) FILTER (kept), 0)::BIGINT AS received,
    CASE
        WHEN declared IS NULL THEN 'failed'
        WHEN received = declared THEN 'complete'
        WHEN received < declared THEN 'short'
        ELSE 'excess'
    END AS outcome
FROM landed_files f
LEFT JOIN ranked USING (file_path)
WHERE channel = 'feed' AND f.pull_id IS NOT NULL
GROUP BY f.pull_id
