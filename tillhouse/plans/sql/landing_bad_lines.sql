SELECT drop_id, file_name, line_no, reason, bad_column, line_text
FROM checked_lines
WHERE reason IS NOT NULL
