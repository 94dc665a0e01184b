WITH {{resolved}},
firsts AS (
  SELECT batch_number, ref_code, ena_accession_number_run_metag AS accession FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_number, ref_code ORDER BY row_ord) AS rn
    FROM accessions WHERE ref_code IS NOT NULL
  ) WHERE rn = 1
)
SELECT r.run_id, f.accession,
       CASE WHEN f.ref_code IS NULL THEN 'no_row' WHEN f.accession IS NULL THEN 'no_accession' ELSE 'ok' END AS status
FROM resolved r LEFT JOIN firsts f ON r.batch_number = f.batch_number AND r.ref_code = f.ref_code
WHERE r.found
