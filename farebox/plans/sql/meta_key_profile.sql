-- Rows, posts, NULL and empty values and longest value per exact key.
SELECT meta_key, count(*) AS row_count, count(DISTINCT post_id) AS post_count,
  count(*) FILTER (WHERE meta_value IS NULL) AS null_values,
  count(*) FILTER (WHERE meta_value = '') AS empty_values,
  CAST(max(length(meta_value)) AS INTEGER) AS max_length
FROM postmeta GROUP BY meta_key
