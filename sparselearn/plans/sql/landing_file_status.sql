WITH per_line AS (
  SELECT file_path, line_id, count(*) AS copies, min(landed_at) AS landed_at, max(line_no) AS line_no
  FROM svm_lines GROUP BY file_path, line_id
),
per_file AS (
  SELECT file_path, count(*) AS lines, sum(copies) - count(*) AS redelivered,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed, max(line_no) AS max_line_no
  FROM per_line GROUP BY file_path
)
SELECT f.file_path, CAST(f.lines AS BIGINT) AS lines, CAST(f.redelivered AS BIGINT) AS redelivered,
       f.first_landed, f.last_landed,
       CAST((SELECT count(*) FROM per_line l WHERE l.file_path = f.file_path
             AND l.landed_at > f.first_landed + INTERVAL 24 HOURS) AS BIGINT) AS late_lines,
       f.max_line_no
FROM per_file f
