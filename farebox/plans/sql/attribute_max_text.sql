-- Greatest text, row count and NULL count per post and exact key.
SELECT post_id, meta_key, max(meta_value) AS max_value, count(*) AS value_rows,
  count(*) FILTER (WHERE meta_value IS NULL) AS null_values
FROM postmeta WHERE meta_key IS NOT NULL GROUP BY post_id, meta_key
