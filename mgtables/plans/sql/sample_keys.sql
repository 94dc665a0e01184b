WITH {{sample_keys}}
SELECT * FROM sample_keys
