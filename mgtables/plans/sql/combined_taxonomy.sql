WITH {{resolution}},
files AS (
  SELECT root || '/' || rel_path AS path, ref_code FROM resolution WHERE found AND kind = '{kind}'
),
{{taxonomy_parse}}
SELECT ref_code, ncbi_tax_id, abundance,
{{ranks}}
FROM judged WHERE reason IS NULL
