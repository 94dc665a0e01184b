WITH {{deliverable}},
keys AS (
  SELECT 'run_id' AS key_kind, regexp_extract(reads_name, '[^_]*$') AS key_value FROM deliverable WHERE reads_name IS NOT NULL
  UNION ALL
  SELECT 'ref_code', ref_code FROM deliverable
)
SELECT key_kind, key_value, count(*) AS n_rows FROM keys GROUP BY key_kind, key_value HAVING count(*) > 1
