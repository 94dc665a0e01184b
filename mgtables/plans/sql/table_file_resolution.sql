WITH {{resolution}}
SELECT run_id, ref_code, kind, rel_path, root, found FROM resolution
