WITH {{requests}},
done AS (SELECT DISTINCT rel_path AS run_id FROM tree_files WHERE root = '/vol/prepared' AND is_dir)
SELECT archive, run_id FROM ids WHERE run_id IS NULL OR run_id NOT IN (SELECT run_id FROM done)
