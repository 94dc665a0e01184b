WITH {{layouts}}
SELECT archive, run_id, layout, n_members FROM layouts
