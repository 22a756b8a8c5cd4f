-- Attribute rows per post id that matches no post header.
SELECT m.post_id, count(*) AS row_count,
  count(*) FILTER (WHERE m.meta_key IN ({booking_keys})) AS booking_rows
FROM postmeta m WHERE m.post_id NOT IN (SELECT ID FROM posts)
GROUP BY m.post_id
