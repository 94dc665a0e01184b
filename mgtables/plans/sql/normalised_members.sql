WITH {{layouts}}
SELECT * FROM normalised
