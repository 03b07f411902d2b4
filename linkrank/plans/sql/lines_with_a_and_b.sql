SELECT count_if(contains(line, 'a'))::BIGINT AS lines_a, count_if(contains(line, 'b'))::BIGINT AS lines_b
FROM text_lines
