WITH {{sample_keys}}
SELECT d.run_info_row_ord, d.tracker_row_ord, d.ref_code,
       CASE WHEN d.reads_name IS NULL THEN 'no_reads_name' ELSE 'overwritten' END AS reason
FROM deliverable d WHERE d.ref_code NOT IN (SELECT ref_code FROM sample_keys WHERE ref_code IS NOT NULL)
