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
c0 AS MATERIALIZED (SELECT id, out_degree, 1.0 / (SELECT n FROM nv) AS rank FROM deg),
c1 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c0 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c0 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c0 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c2 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c1 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c1 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c1 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c3 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c2 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c2 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c2 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c4 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c3 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c3 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c3 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c5 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c4 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c4 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c4 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c6 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c5 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c5 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c5 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c7 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c6 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c6 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c6 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c8 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c7 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c7 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c7 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c9 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c8 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c8 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c8 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c10 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c9 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c9 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c9 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c11 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c10 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c10 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c10 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c12 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c11 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c11 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c11 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c13 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c12 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c12 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c12 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c14 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c13 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c13 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c13 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c15 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c14 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c14 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c14 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
d0 AS MATERIALIZED (SELECT id, out_degree, 1.0 / (SELECT n FROM nv) AS rank FROM deg),
d1 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d0 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d2 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d1 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d3 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d2 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d4 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d3 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d5 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d4 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d6 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d5 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d7 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d6 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d8 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d7 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d9 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d8 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d10 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d9 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d11 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d10 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d12 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d11 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d13 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d12 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d14 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d13 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
),
d15 AS MATERIALIZED (
    SELECT s.id, g.out_degree, 0.85 * s.s + 0.15 / (SELECT n FROM nv) AS rank
    FROM (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
          FROM edges e JOIN d14 q ON e.src = q.id GROUP BY e.dst) s
    JOIN deg g ON g.id = s.id
)
SELECT c.id AS page, c.rank AS rank_conserve, d.rank AS rank_drop, c.rank - d.rank AS diff
FROM c15 c LEFT JOIN d15 d ON c.id = d.id
