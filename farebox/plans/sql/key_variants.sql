-- Keys equal to a booking key only after lower-casing and trimming white space.
SELECT meta_key, lower(trim(meta_key, E' \t\n\r\x0B\x0C')) AS canonical, count(*) AS row_count,
  count(DISTINCT post_id) AS post_count
FROM postmeta
WHERE meta_key NOT IN ({booking_keys})
  AND lower(trim(meta_key, E' \t\n\r\x0B\x0C')) IN ({booking_keys})
GROUP BY meta_key
