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
verts AS MATERIALIZED (
    SELECT id, min({'l': line_no, 'p': pos}) AS f FROM occ GROUP BY id
),
deg AS MATERIALIZED (
    SELECT v.id, v.f.l AS first_line, v.f.p AS first_pos,
           coalesce(i.c, 0)::BIGINT AS in_degree, coalesce(o.c, 0)::BIGINT AS out_degree
    FROM verts v
    LEFT JOIN (SELECT dst, count(*) AS c FROM edges GROUP BY dst) i ON v.id = i.dst
    LEFT JOIN (SELECT src, count(*) AS c FROM edges GROUP BY src) o ON v.id = o.src
),
nv AS (SELECT count(*)::DOUBLE AS n, count_if(out_degree = 0) AS z FROM deg)
SELECT kind, position::INTEGER AS position, page, degree FROM (
    SELECT 'in' AS kind, row_number() OVER (ORDER BY in_degree DESC, id) AS position, id AS page, in_degree AS degree FROM deg
    UNION ALL
    SELECT 'out', row_number() OVER (ORDER BY out_degree DESC, id), id, out_degree FROM deg
) WHERE position <= 20
