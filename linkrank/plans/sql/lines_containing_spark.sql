SELECT path, line_no, line FROM text_lines WHERE contains(line, 'spark')
