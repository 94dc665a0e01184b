WITH {{resolution}},
all_kinds AS (SELECT unnest(['LSU', 'SSU', 'go', 'go_slim', 'ips', 'ko', 'pfam']) AS kind)
SELECT a.kind,
       count(r.run_id) FILTER (WHERE r.found) AS n_found,
       count(r.run_id) FILTER (WHERE NOT r.found) AS n_missing,
       count(r.run_id) AS n_keys
FROM all_kinds a LEFT JOIN resolution r ON a.kind = r.kind
GROUP BY a.kind
