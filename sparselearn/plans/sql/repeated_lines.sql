SELECT line, CAST(count(DISTINCT line_id) AS BIGINT) AS copies, min(line_id) AS first_line_id
FROM svm_lines GROUP BY line HAVING count(DISTINCT line_id) >= 2
