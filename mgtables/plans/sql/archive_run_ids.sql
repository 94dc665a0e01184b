WITH {{requests}}
SELECT archive, format, run_id FROM ids
