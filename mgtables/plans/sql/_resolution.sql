{{sample_keys}},
kinds AS (SELECT unnest(['LSU', 'SSU', 'go', 'go_slim', 'ips', 'ko', 'pfam']) AS kind),
expected AS (
  SELECT k.run_id, k.ref_code, k.sample_ord, kinds.kind,
         k.source_mat_id || '-tables/' || CASE WHEN kinds.kind IN ('LSU', 'SSU')
              THEN k.prefix || '.merged_' || kinds.kind || '.fasta.mseq.tsv'
              ELSE k.prefix || '.merged.summary.' || kinds.kind END AS rel_path
  FROM sample_keys k CROSS JOIN kinds
),
best AS (
  SELECT rel_path, min(CASE root WHEN '/vol/tables_v1' THEN 1 WHEN '/vol/tables_v2' THEN 2 END) AS rk
  FROM tree_files WHERE NOT is_dir AND root IN ('/vol/tables_v1', '/vol/tables_v2') GROUP BY rel_path
),
resolution AS (
  SELECT e.run_id, e.ref_code, e.kind, e.rel_path, e.sample_ord,
         CASE b.rk WHEN 1 THEN '/vol/tables_v1' WHEN 2 THEN '/vol/tables_v2' END AS root,
         b.rk IS NOT NULL AS found
  FROM expected e LEFT JOIN best b ON e.rel_path = b.rel_path
)
