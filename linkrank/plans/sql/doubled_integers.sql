WITH ints AS (
    -- a line counts when, trimmed of spaces, tabs and carriage returns, it is a signed 64-bit decimal integer
    SELECT TRY_CAST(t AS BIGINT) AS value
    FROM (SELECT trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT value, (value::DECIMAL(20, 0) * 2)::DECIMAL(20, 0) AS doubled FROM ints
