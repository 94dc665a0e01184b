WITH f AS (
  SELECT * FROM tree_files
  WHERE NOT is_dir AND root IN ('/vol/tables_v1', '/vol/tables_v2') AND regexp_full_match(rel_path, '[^/]+-tables/[^/]+')
)
SELECT a.rel_path, a.mtime AS mtime_first, b.mtime AS mtime_second, a.size AS size_first, b.size AS size_second,
       b.mtime > a.mtime AS newer_in_second
FROM f a JOIN f b ON a.rel_path = b.rel_path
WHERE a.root = '/vol/tables_v1' AND b.root = '/vol/tables_v2'
