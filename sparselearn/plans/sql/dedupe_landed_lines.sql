SELECT DISTINCT ON (line_id) line_id, file_path, line_no, line, landed_at FROM svm_lines
