WITH {{resolution}},
files AS (
  SELECT root || '/' || rel_path AS path, ref_code FROM resolution WHERE found AND kind = '{kind}'
),
lines AS (
  SELECT fl.ref_code, l.text, {{csv_fields}} AS f, {{csv_ok}} AS ok
  FROM summary_lines l JOIN files fl ON l.path = fl.path
  WHERE l.text <> ''
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(f[{count_pos}], '[+-]?[0-9]+') THEN TRY_CAST(f[{count_pos}] AS BIGINT) END AS abundance
  FROM lines
)
SELECT ref_code, {select}, abundance
FROM parsed WHERE ok AND len(f) = {n_fields} AND abundance IS NOT NULL
