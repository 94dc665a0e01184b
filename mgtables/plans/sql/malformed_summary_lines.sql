WITH l AS (
  SELECT line_id, path, line_no, text, nullif(regexp_extract(path, '\.merged\.summary\.([^/]*)$', 1), '') AS kind,
         {{csv_fields}} AS f, {{csv_ok}} AS ok
  FROM summary_lines WHERE text <> ''
),
c AS (
  SELECT *, CASE WHEN kind IN ('go', 'go_slim') THEN 4 ELSE 3 END AS nf,
         CASE WHEN kind IN ('go', 'go_slim') THEN f[4] ELSE f[1] END AS count_txt
  FROM l
)
SELECT line_id, path, line_no,
       CASE WHEN NOT ok OR len(f) <> nf THEN 'field_count' ELSE 'bad_count' END AS reason, text
FROM c
WHERE NOT ok OR len(f) <> nf OR NOT coalesce(regexp_full_match(count_txt, '[+-]?[0-9]+'), false)
