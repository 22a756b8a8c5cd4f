-- Every user numbered by sign-up time, newest first, ties by id.
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS seq, id, email, created_at FROM site_users
