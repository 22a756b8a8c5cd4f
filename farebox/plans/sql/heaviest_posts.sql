-- The ten posts with the most attribute rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, post_id) AS INTEGER) AS place, post_id, count(*) AS row_count,
  count(*) / (SELECT count(*) FROM postmeta)::DOUBLE AS share
FROM postmeta GROUP BY post_id ORDER BY row_count DESC, post_id LIMIT 10
