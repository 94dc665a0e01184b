hdr AS (SELECT path, string_split(text, chr(9)) AS h FROM taxonomy_lines WHERE line_no = 2),
bound AS (
  SELECT fl.*, len(h) AS nh,
         list_position(h, regexp_extract(fl.path, '\.merged_(LSU|SSU)\.[^/]*$', 1) || '_rRNA') AS ap,
         list_position(h, 'taxonomy') AS tp, list_position(h, 'taxid') AS xp
  FROM files fl LEFT JOIN hdr ON fl.path = hdr.path
),
data AS (
  SELECT b.*, l.line_id, l.line_no, string_split(l.text, chr(9)) AS f
  FROM taxonomy_lines l JOIN bound b ON l.path = b.path
  WHERE l.line_no > 2 AND l.text <> ''
),
fields AS (
  SELECT *, len(f) AS n,
         CASE WHEN ap IS NOT NULL THEN f[ap] END AS a_txt,
         CASE WHEN tp IS NOT NULL THEN f[tp] END AS lin,
         CASE WHEN xp IS NOT NULL THEN f[xp] END AS x_txt
  FROM data
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(a_txt, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         THEN TRY_CAST(a_txt AS DOUBLE) END AS abundance,
    CASE WHEN regexp_full_match(x_txt, '[+-]?[0-9]+') THEN TRY_CAST(x_txt AS BIGINT) END AS ncbi_tax_id,
    regexp_full_match(lin, '(?:sk|k|p|c|o|f|g|s)__(?:[^;_]|_[^;_])*_?(?:;(?:sk|k|p|c|o|f|g|s)__(?:[^;_]|_[^;_])*_?)*') AS lin_ok
  FROM fields
),
judged AS (
  SELECT *,
    CASE WHEN nh IS NULL OR n <> nh THEN 'field_count'
         WHEN lin IS NOT NULL AND NOT lin_ok THEN 'lineage'
         WHEN (a_txt IS NOT NULL AND abundance IS NULL) OR (x_txt IS NOT NULL AND ncbi_tax_id IS NULL) THEN 'number'
    END AS reason,
    string_split(lin, ';') AS lv
  FROM parsed
)
