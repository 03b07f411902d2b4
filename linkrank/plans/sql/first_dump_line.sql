SELECT line_no, line FROM inlink_lines ORDER BY line_no LIMIT 1
