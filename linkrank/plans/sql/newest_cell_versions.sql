WITH puts AS (
    SELECT *, length(column_name) - length(replace(column_name, ':', '')) AS colons FROM cell_puts
),
versions AS (
    -- distinct valid versions: exactly one colon, non-empty family and qualifier
    SELECT DISTINCT row_key, split_part(column_name, ':', 1) AS family, split_part(column_name, ':', 2) AS qualifier, ts, value
    FROM puts
    WHERE colons = 1 AND NOT starts_with(column_name, ':') AND NOT ends_with(column_name, ':')
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC NULLS LAST) AS k
    FROM versions
)
SELECT row_key, family, qualifier, ts, value FROM ordered WHERE k = 1
