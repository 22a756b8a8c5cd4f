-- Every stored attribute after a dump that prints the word NULL for missing values.
SELECT meta_id, post_id, nullif(meta_key, 'NULL') AS meta_key, nullif(meta_value, 'NULL') AS meta_value
FROM postmeta
