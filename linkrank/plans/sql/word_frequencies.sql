SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
GROUP BY word
