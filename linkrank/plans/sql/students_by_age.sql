-- Students by the age in their newest info:age cell; a newest value that is no age counts as null.
WITH newest AS (
    SELECT row_key, first(value ORDER BY ts DESC, value DESC NULLS LAST) AS value
    FROM cell_puts WHERE column_name = 'info:age' GROUP BY row_key
), trimmed AS (SELECT trim(value, chr(32) || chr(9) || chr(13)) AS age FROM newest)
SELECT CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN CAST(age AS INTEGER) END AS age, count(*) AS students
FROM trimmed GROUP BY 1
