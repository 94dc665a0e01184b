WITH {{resolved}},
env AS (
  SELECT ref_code, env_package FROM (
    SELECT *, row_number() OVER (PARTITION BY ref_code ORDER BY row_ord) AS rn FROM logsheet WHERE ref_code IS NOT NULL
  ) WHERE rn = 1
),
track AS (
  SELECT sheet, ref_code, who, version FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet, ref_code ORDER BY row_ord) AS rn FROM run_track WHERE ref_code IS NOT NULL
  ) WHERE rn = 1
),
routed AS (
  SELECT r.run_id, r.ref_code, e.env_package, e.ref_code IS NOT NULL AS logged,
         CASE e.env_package WHEN 'water_column' THEN 'filters' WHEN 'soft_sediment' THEN 'sediments' END AS sheet
  FROM resolved r LEFT JOIN env e ON r.ref_code = e.ref_code
  WHERE r.found
)
SELECT o.run_id, o.ref_code, o.env_package, o.sheet, t.who, t.version,
       CASE WHEN NOT o.logged THEN 'no_logsheet' WHEN o.sheet IS NULL THEN 'bad_env_package'
            WHEN t.ref_code IS NULL THEN 'no_run_track' ELSE 'ok' END AS status
FROM routed o LEFT JOIN track t ON o.sheet = t.sheet AND o.ref_code = t.ref_code
