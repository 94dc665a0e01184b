deliverable AS (
  SELECT r.row_ord AS run_info_row_ord, t.row_ord AS tracker_row_ord, r.ref_code, r.batch_number, t.batch,
         r.reads_name, r.source_mat_id, r.ref_code_seq, r.lib_reads_seqd, t.sample_type
  FROM run_info r JOIN tracker t ON r.ref_code = t.ref_code
  WHERE t.batch IN ('001', '002')
    AND r.lib_reads_seqd IS NOT NULL AND r.lib_reads_seqd <> 'NA'
    AND t.sample_type IN ('filters', 'sediment')
)
