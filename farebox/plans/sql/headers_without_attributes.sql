-- Booking headers with no exact booking attribute row.
SELECT ID, post_status, post_date FROM posts
WHERE post_type = 'chbs_booking'
  AND ID NOT IN (SELECT post_id FROM postmeta WHERE meta_key IN ({booking_keys}))
