WITH toks AS (
    -- tokens: maximal runs of characters other than Unicode whitespace
    SELECT line_no, regexp_extract_all(line, '[^\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tk
    FROM inlink_lines
),
occ AS MATERIALIZED (
    SELECT line_no, unnest(tk) AS id, generate_subscripts(tk, 1) - 1 AS pos FROM toks
),
edges AS MATERIALIZED (
    SELECT src, dst FROM (SELECT tk[1] AS dst, unnest(tk[2:]) AS src FROM toks WHERE len(tk) > 1)
),
pages AS MATERIALIZED (
    -- the site is the name up to its last '-'; its code points are summed
    SELECT id, list_sum([unicode(c) FOR c IN regexp_extract_all(regexp_replace(id, '-[^-]*$', ''), '(?s).')])::BIGINT % 10 AS p
    FROM (SELECT DISTINCT id FROM occ)
),
links AS (
    SELECT s.p, count(*) AS edges, count_if(s.p = d.p) AS inner_edges
    FROM edges JOIN pages s ON src = s.id JOIN pages d ON dst = d.id GROUP BY s.p
)
SELECT k::INT AS partition, (SELECT count(*) FROM pages WHERE p = k)::BIGINT AS pages,
       coalesce(edges, 0)::BIGINT AS edges, coalesce(inner_edges, 0)::BIGINT AS inner_edges
FROM range(10) r(k) LEFT JOIN links ON p = k
