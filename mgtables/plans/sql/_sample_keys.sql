{{deliverable}},
keyed AS (
  SELECT regexp_extract(reads_name, '[^_]*$') AS run_id, ref_code, split_part(ref_code_seq, '_', 1) AS prefix,
         source_mat_id, batch_number, run_info_row_ord, tracker_row_ord
  FROM deliverable WHERE reads_name IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id ORDER BY batch_number, run_info_row_ord, tracker_row_ord) AS rn_first,
    row_number() OVER (PARTITION BY run_id ORDER BY batch_number DESC, run_info_row_ord DESC, tracker_row_ord DESC) AS rn_last
  FROM keyed
),
firsts AS (
  SELECT run_id, row_number() OVER (ORDER BY batch_number, run_info_row_ord, tracker_row_ord) AS sample_ord
  FROM ranked WHERE rn_first = 1
),
sample_keys AS (
  SELECT l.run_id, l.ref_code, l.prefix, l.source_mat_id, f.sample_ord
  FROM ranked l JOIN firsts f ON l.run_id = f.run_id WHERE l.rn_last = 1
)
