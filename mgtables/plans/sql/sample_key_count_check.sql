WITH {{sample_keys}}
SELECT count(*) AS n_keys, CAST(181 AS BIGINT) AS expected, count(*) = 181 AS ok FROM sample_keys
