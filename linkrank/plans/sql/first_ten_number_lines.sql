SELECT path, line_no, line FROM number_lines ORDER BY path, line_no LIMIT 10
