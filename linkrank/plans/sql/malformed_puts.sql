WITH puts AS (
    SELECT *, length(column_name) - length(replace(column_name, ':', '')) AS colons FROM cell_puts
)
SELECT row_key, column_name, ts, value,
       CASE WHEN colons = 0 THEN 'no_colon'
            WHEN colons > 1 THEN 'extra_colon'
            WHEN starts_with(column_name, ':') THEN 'empty_family'
            ELSE 'empty_qualifier' END AS reason
FROM puts
WHERE colons <> 1 OR starts_with(column_name, ':') OR ends_with(column_name, ':')
