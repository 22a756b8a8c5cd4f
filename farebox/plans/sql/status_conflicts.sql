-- Published bookings with several distinct stored statuses.
SELECT p.ID, list(DISTINCT m.meta_value ORDER BY m.meta_value) AS statuses, max(m.meta_value) AS chosen,
  max(m.meta_value) = '2' AS billable
FROM posts p JOIN postmeta m ON m.post_id = p.ID
WHERE p.post_type = 'chbs_booking' AND p.post_status = 'publish'
  AND m.meta_key = 'chbs_booking_status_id' AND m.meta_value IS NOT NULL
GROUP BY p.ID
HAVING count(DISTINCT m.meta_value) >= 2
