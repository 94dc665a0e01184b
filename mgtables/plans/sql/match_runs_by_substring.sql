WITH d AS (
  SELECT CASE WHEN rel_path = 'results' THEN root ELSE regexp_replace(rel_path, '/results$', '') END AS parent
  FROM tree_files WHERE is_dir AND name = 'results'
),
ids AS (
  SELECT DISTINCT regexp_extract(regexp_extract(parent, '[^/]*$'), '[^_]*$') AS run_id FROM d
),
runs AS (SELECT run_id FROM ids WHERE contains(run_id, '.')),
hits AS (
  SELECT r.run_id, i.ref_code, i.source_mat_id, split_part(i.reads_name, '_', 1) AS prefix,
         row_number() OVER (PARTITION BY r.run_id ORDER BY i.batch_number, i.row_ord) AS rn
  FROM runs r JOIN run_info i ON contains(coalesce(i.reads_name, ''), r.run_id)
)
SELECT r.run_id, h.ref_code, h.source_mat_id, h.prefix, h.run_id IS NOT NULL AS matched
FROM runs r LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON r.run_id = h.run_id
