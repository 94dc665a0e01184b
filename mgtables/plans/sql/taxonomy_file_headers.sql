WITH files AS (
  SELECT path,
         max(CASE WHEN line_no = 2 THEN text END) AS header,
         count(*) FILTER (WHERE line_no > 2 AND text <> '') AS n_data_lines
  FROM taxonomy_lines GROUP BY path
),
k AS (SELECT *, nullif(regexp_extract(path, '\.merged_(LSU|SSU)\.[^/]*$', 1), '') AS kind, string_split(header, chr(9)) AS h FROM files)
SELECT path, kind, header IS NOT NULL AS has_header,
       CAST(list_position(h, kind || '_rRNA') AS INTEGER) AS abundance_pos,
       CAST(list_position(h, 'taxonomy') AS INTEGER) AS taxonomy_pos,
       CAST(list_position(h, 'taxid') AS INTEGER) AS taxid_pos,
       n_data_lines
FROM k
