WITH hdr AS (SELECT path, list_position(string_split(text, chr(9)), 'taxonomy') AS tp FROM taxonomy_lines WHERE line_no = 2),
texts AS (
  SELECT DISTINCT string_split(l.text, chr(9))[h.tp] AS taxonomy
  FROM taxonomy_lines l JOIN hdr h ON l.path = h.path
  WHERE l.line_no > 2 AND h.tp IS NOT NULL
),
v AS (
  SELECT taxonomy, string_split(taxonomy, ';') AS lv,
         coalesce(regexp_full_match(taxonomy, '(?:sk|k|p|c|o|f|g|s)__(?:[^;_]|_[^;_])*_?(?:;(?:sk|k|p|c|o|f|g|s)__(?:[^;_]|_[^;_])*_?)*'), false) AS valid
  FROM texts WHERE taxonomy IS NOT NULL
),
r AS (SELECT taxonomy, valid, {{ranks}} FROM v)
SELECT taxonomy,
  CASE WHEN valid THEN superkingdom END AS superkingdom, CASE WHEN valid THEN kingdom END AS kingdom,
  CASE WHEN valid THEN phylum END AS phylum, CASE WHEN valid THEN "class" END AS "class",
  CASE WHEN valid THEN "order" END AS "order", CASE WHEN valid THEN family END AS family,
  CASE WHEN valid THEN genus END AS genus, CASE WHEN valid THEN species END AS species, valid
FROM r
