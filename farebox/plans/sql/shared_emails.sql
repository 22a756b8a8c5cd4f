-- Addresses held by several users once case and outer white space are ignored.
SELECT lower(trim(email, E' \t\n\r\x0B\x0C')) AS email, count(*) AS user_count, list(id ORDER BY id) AS ids
FROM site_users
WHERE email IS NOT NULL AND trim(email, E' \t\n\r\x0B\x0C') <> ''
GROUP BY 1 HAVING count(*) >= 2
