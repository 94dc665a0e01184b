WITH {{resolved}}
SELECT * FROM resolved
