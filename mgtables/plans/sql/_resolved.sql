named AS (
  SELECT regexp_extract(reads_name, '[^_]*$') AS run_id, ref_code, split_part(reads_name, '_', 1) AS prefix,
         batch_number, source_mat_id,
         row_number() OVER (PARTITION BY regexp_extract(reads_name, '[^_]*$') ORDER BY batch_number, row_ord) AS rn
  FROM run_info WHERE reads_name IS NOT NULL
),
resolved AS (
  SELECT s.run_id, n.ref_code, n.prefix, n.batch_number, n.source_mat_id, n.run_id IS NOT NULL AS found
  FROM run_settings s LEFT JOIN (SELECT * FROM named WHERE rn = 1) n ON s.run_id = n.run_id
)
