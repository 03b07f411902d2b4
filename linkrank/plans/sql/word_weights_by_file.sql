WITH lines AS (SELECT path, line_no, min(line) AS line FROM text_lines WHERE path IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT word, path, count(*)::BIGINT AS count
    FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM lines) WHERE word <> '' GROUP BY ALL
)
SELECT word, path, count, count(*) OVER (PARTITION BY word)::BIGINT AS files,
       count * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
