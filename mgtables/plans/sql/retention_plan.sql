SELECT file_id, rel_path,
       CASE WHEN regexp_matches(name, '\.merged_CDS\.I5_[0-9]+\.tsv\.gz$') OR ends_with(name, '.chunks') THEN 'drop'
            WHEN name IN ('ro-crate-metadata.json', '.gitignore') OR ends_with(name, '.dvc') THEN 'keep'
            ELSE 'drop' END AS action
FROM tree_files WHERE root = '/vol/prepared' AND NOT is_dir
