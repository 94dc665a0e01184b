m AS (
  SELECT *, split_part(member_path, '/', 1) AS top,
         CASE WHEN ends_with(archive, '.zip') THEN regexp_extract(substr(archive, 1, length(archive) - 4), '[^_]*$')
              WHEN ends_with(archive, '.tar.bz2') THEN substr(archive, 1, length(archive) - 8) END AS run_id
  FROM archive_members
),
layouts AS (
  SELECT archive, any_value(run_id) AS run_id,
         CASE WHEN bool_or(top = run_id) THEN 'nested'
              WHEN bool_or(top = 'results')
                   AND count(DISTINCT CASE WHEN NOT is_dir AND NOT contains(member_path, '/') AND ends_with(member_path, '.yml') THEN member_path END) = 2
              THEN 'flat' ELSE 'broken' END AS layout,
         count(*) AS n_members
  FROM m GROUP BY archive
),
normalised AS (
  SELECT m.member_id, m.archive, l.run_id,
         CASE WHEN l.layout = 'nested' THEN m.member_path ELSE l.run_id || '/' || m.member_path END AS rel_path,
         m.is_dir, m.size
  FROM m JOIN layouts l ON m.archive = l.archive
  WHERE l.layout <> 'broken' AND NOT starts_with(m.member_path, '/') AND NOT list_contains(string_split(m.member_path, '/'), '..')
)
