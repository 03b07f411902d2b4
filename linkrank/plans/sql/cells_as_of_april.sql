-- Every cell as it stood on 2025-04-01 UTC, with the number of its versions up to then.
WITH versions AS (
    SELECT DISTINCT row_key, split_part(column_name, ':', 1) AS family, split_part(column_name, ':', 2) AS qualifier, ts, value
    FROM cell_puts
    WHERE regexp_full_match(column_name, '[^:]+:[^:]+', 's') AND ts <= 1743465600000
)
SELECT row_key, family, qualifier, max(ts) AS ts,
       first(value ORDER BY ts DESC, value DESC NULLS LAST) AS value, count(*) AS versions
FROM versions
GROUP BY row_key, family, qualifier
