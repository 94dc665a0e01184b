WITH files AS (SELECT DISTINCT path FROM taxonomy_lines),
{{taxonomy_parse}}
SELECT line_id, path, line_no, reason FROM judged WHERE reason IS NOT NULL
