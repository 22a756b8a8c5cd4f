-- Published bookings per effective status text, with those lacking attributes counted apart.
SELECT w.booking_status_id AS status, count(*) AS bookings, count(*) FILTER (WHERE w.post_id IS NULL) AS without_attributes,
  coalesce(w.booking_status_id = '2', false) AS billable
FROM posts p LEFT JOIN (
  SELECT post_id, max(CASE WHEN meta_key = 'chbs_booking_status_id' THEN meta_value END) AS booking_status_id
  FROM postmeta WHERE meta_key IN ('chbs_booking_status_id') GROUP BY post_id
) w ON p.ID = w.post_id
WHERE p.post_type = 'chbs_booking' AND p.post_status = 'publish'
GROUP BY 1, 4
