SELECT row_ord, regexp_extract(reads_name, '[^_]*$') AS run_id, split_part(reads_name, '_', 1) AS prefix FROM run_info
