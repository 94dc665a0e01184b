requests AS (
  SELECT line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)[1] AS archive
  FROM archive_list WHERE line <> ''
),
ids AS (
  SELECT archive,
         CASE WHEN ends_with(archive, '.zip') THEN 'zip' WHEN ends_with(archive, '.tar.bz2') THEN 'tar' END AS format,
         CASE WHEN ends_with(archive, '.zip') THEN regexp_extract(substr(archive, 1, length(archive) - 4), '[^_]*$')
              WHEN ends_with(archive, '.tar.bz2') THEN substr(archive, 1, length(archive) - 8) END AS run_id
  FROM (SELECT DISTINCT archive FROM requests)
)
