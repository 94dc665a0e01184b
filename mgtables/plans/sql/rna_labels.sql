WITH f AS (
  SELECT split_part(rel_path, '/', 1) AS run_id, name FROM tree_files
  WHERE root = '/vol/prepared' AND NOT is_dir
    AND rel_path = split_part(rel_path, '/', 1) || '/results/sequence-categorisation/' || name
)
SELECT run_id, name, split_part(name, '.', 1) AS rna_type,
       CASE WHEN split_part(name, '.', 1) <> '5_8S' THEN split_part(name, '.', 2) END AS rfam_accession
FROM f
