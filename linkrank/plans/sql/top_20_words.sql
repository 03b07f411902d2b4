SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS position, word, count
FROM (
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
    GROUP BY word
)
QUALIFY position <= 20
