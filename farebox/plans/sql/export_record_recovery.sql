-- Whole records of raw exports: a record starts at digits and a tab, and surplus tabs belong
-- to the only free-text column.
WITH headers AS (
  SELECT export_file, string_split(line, chr(9)) AS header,
    list_filter(generate_series(1, len(string_split(line, chr(9)))),
      lambda i: string_split(line, chr(9))[i] IN ('NOTES', 'meta_value', 'post_title')) AS free
  FROM export_lines WHERE line_no = 1
), numbered AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '^[0-9]+\t') THEN line_no END)
    OVER (PARTITION BY export_file ORDER BY line_no) AS record
  FROM export_lines WHERE line_no > 1
), records AS (
  SELECT export_file, record AS line_no, count(*) AS line_count,
    string_split(string_agg(line, chr(10) ORDER BY line_no), chr(9)) AS cut
  FROM numbered WHERE record IS NOT NULL GROUP BY export_file, record
), counted AS (
  SELECT *, len(cut) - len(header) AS surplus FROM records JOIN headers USING (export_file)
)
SELECT export_file, line_no, line_count,
  CASE WHEN surplus = 0 THEN cut
    ELSE cut[:free[1] - 1] || [array_to_string(cut[free[1]:free[1] + surplus], chr(9))] || cut[free[1] + surplus + 1:]
  END AS fields
FROM counted WHERE surplus = 0 OR (surplus > 0 AND len(free) = 1)
