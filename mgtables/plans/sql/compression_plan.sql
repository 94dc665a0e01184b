WITH {{layouts}},
direct AS (
  SELECT *, substr(rel_path, length(run_id) + 10) AS name FROM normalised
  WHERE NOT is_dir AND starts_with(rel_path, run_id || '/results/')
)
SELECT member_id, run_id, rel_path, rel_path || '.bz2' AS target_rel_path
FROM direct
WHERE name <> '' AND NOT contains(name, '/')
  AND (name = 'final.contigs.fa' OR ends_with(name, '.fastq.trimmed.fasta') OR ends_with(name, '.merged_CDS.faa')
       OR ends_with(name, '.merged_CDS.ffn') OR ends_with(name, '.merged.cmsearch.all.tblout.deoverlapped')
       OR ends_with(name, '.merged.fasta') OR ends_with(name, '.merged.motus.tsv') OR ends_with(name, '.merged.unfiltered_fasta'))
