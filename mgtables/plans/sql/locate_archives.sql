WITH {{requests}},
subs AS (
  SELECT * FROM (VALUES ('BLANKS', 1), ('FILTERS', 2), ('MOCKS', 3), ('SEDIMENTS', 4), ('RUN_0223_FCA', 5),
                        ('RUN_0622_FCB', 6), ('RUN_0712_FCC', 7)) AS t(subfolder, rk)
),
hits AS (
  SELECT i.archive, s.subfolder, s.rk
  FROM ids i JOIN subs s ON TRUE
  JOIN tree_files f ON f.root = '/vol/archives' AND NOT f.is_dir AND f.rel_path = s.subfolder || '/' || i.archive
),
best AS (SELECT archive, arg_min(subfolder, rk) AS subfolder FROM hits GROUP BY archive)
SELECT i.archive, b.subfolder,
       CASE WHEN b.subfolder IS NOT NULL THEN '/vol/archives/' || b.subfolder || '/' || i.archive END AS path,
       b.subfolder IS NOT NULL AS found
FROM ids i LEFT JOIN best b ON i.archive = b.archive
