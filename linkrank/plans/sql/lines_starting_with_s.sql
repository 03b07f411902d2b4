SELECT path, line_no, line FROM text_lines WHERE starts_with(line, 's')
