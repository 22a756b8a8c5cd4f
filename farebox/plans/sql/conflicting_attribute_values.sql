-- Booking attributes stored on one post with two or more distinct texts.
SELECT post_id, meta_key, list(DISTINCT meta_value ORDER BY meta_value) AS texts, max(meta_value) AS chosen,
  count(*) AS row_count
FROM postmeta
WHERE meta_key IN ({booking_keys}) AND meta_value IS NOT NULL
GROUP BY post_id, meta_key
HAVING count(DISTINCT meta_value) >= 2
