WITH {{resolution}}
SELECT run_id, ref_code, kind, rel_path FROM resolution WHERE NOT found
