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
nv AS (SELECT count(*)::DOUBLE AS n, count_if(out_degree = 0) AS z FROM deg),
b0 AS MATERIALIZED (
    SELECT id, out_degree,
           CASE WHEN (SELECT z FROM nv) > 0 THEN 1.0 / (SELECT n FROM nv) + 1.0 / ((SELECT n FROM nv) * (SELECT z FROM nv))
                ELSE 1.0 / (SELECT n FROM nv) END AS rank
    FROM deg
),
b1 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b0 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b2 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b1 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b3 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b2 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b4 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b3 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b5 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b4 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b6 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b5 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b7 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b6 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b8 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b7 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b9 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b8 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b10 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b9 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b11 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b10 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b12 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b11 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b13 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b12 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b14 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b13 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
b15 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN b14 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
)
SELECT id AS page, rank FROM b15
