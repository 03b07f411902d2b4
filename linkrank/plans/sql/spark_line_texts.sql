SELECT line FROM text_lines WHERE contains(line, 'spark')
