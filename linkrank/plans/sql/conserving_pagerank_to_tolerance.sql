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
c16 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c15 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c15 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c15 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c17 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c16 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c16 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c16 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c18 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c17 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c17 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c17 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c19 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c18 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c18 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c18 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c20 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c19 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c19 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c19 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c21 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c20 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c20 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c20 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c22 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c21 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c21 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c21 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c23 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c22 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c22 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c22 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c24 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c23 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c23 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c23 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c25 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c24 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c24 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c24 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c26 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c25 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c25 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c25 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c27 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c26 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c26 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c26 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c28 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c27 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c27 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c27 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c29 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c28 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c28 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c28 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c30 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c29 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c29 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c29 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c31 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c30 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c30 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c30 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c32 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c31 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c31 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c31 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c33 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c32 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c32 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c32 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c34 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c33 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c33 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c33 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c35 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c34 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c34 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c34 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c36 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c35 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c35 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c35 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c37 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c36 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c36 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c36 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c38 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c37 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c37 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c37 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c39 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c38 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c38 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c38 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c40 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c39 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c39 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c39 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c41 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c40 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c40 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c40 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c42 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c41 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c41 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c41 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c43 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c42 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c42 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c42 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c44 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c43 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c43 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c43 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c45 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c44 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c44 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c44 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c46 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c45 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c45 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c45 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c47 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c46 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c46 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c46 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c48 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c47 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c47 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c47 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c49 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c48 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c48 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c48 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c50 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c49 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c49 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c49 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c51 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c50 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c50 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c50 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c52 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c51 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c51 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c51 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c53 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c52 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c52 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c52 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c54 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c53 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c53 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c53 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c55 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c54 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c54 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c54 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c56 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c55 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c55 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c55 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c57 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c56 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c56 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c56 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c58 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c57 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c57 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c57 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c59 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c58 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c58 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c58 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c60 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c59 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c59 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c59 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c61 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c60 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c60 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c60 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c62 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c61 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c61 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c61 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c63 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c62 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c62 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c62 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c64 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c63 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c63 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c63 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c65 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c64 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c64 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c64 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c66 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c65 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c65 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c65 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c67 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c66 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c66 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c66 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c68 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c67 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c67 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c67 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c69 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c68 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c68 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c68 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c70 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c69 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c69 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c69 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c71 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c70 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c70 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c70 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c72 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c71 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c71 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c71 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c73 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c72 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c72 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c72 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c74 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c73 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c73 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c73 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c75 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c74 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c74 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c74 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c76 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c75 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c75 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c75 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c77 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c76 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c76 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c76 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c78 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c77 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c77 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c77 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c79 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c78 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c78 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c78 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c80 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c79 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c79 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c79 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c81 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c80 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c80 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c80 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c82 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c81 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c81 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c81 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c83 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c82 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c82 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c82 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c84 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c83 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c83 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c83 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c85 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c84 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c84 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c84 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c86 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c85 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c85 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c85 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c87 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c86 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c86 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c86 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c88 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c87 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c87 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c87 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c89 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c88 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c88 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c88 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c90 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c89 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c89 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c89 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c91 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c90 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c90 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c90 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c92 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c91 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c91 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c91 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c93 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c92 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c92 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c92 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c94 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c93 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c93 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c93 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c95 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c94 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c94 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c94 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c96 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c95 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c95 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c95 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c97 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c96 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c96 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c96 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c98 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c97 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c97 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c97 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c99 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c98 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c98 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c98 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
c100 AS MATERIALIZED (
    SELECT p.id, p.out_degree,
           0.85 * (coalesce(s.s, 0) + (SELECT coalesce(sum(rank), 0) FROM c99 WHERE out_degree = 0) / (SELECT n FROM nv))
           + 0.15 / (SELECT n FROM nv) AS rank
    FROM c99 p
    LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.out_degree) AS s
               FROM edges e JOIN c99 q ON e.src = q.id GROUP BY e.dst) s ON p.id = s.id
),
l1 AS (
    SELECT 1 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c1 a JOIN c0 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 2 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c2 a JOIN c1 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 3 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c3 a JOIN c2 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 4 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c4 a JOIN c3 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 5 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c5 a JOIN c4 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 6 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c6 a JOIN c5 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 7 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c7 a JOIN c6 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 8 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c8 a JOIN c7 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 9 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c9 a JOIN c8 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 10 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c10 a JOIN c9 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 11 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c11 a JOIN c10 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 12 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c12 a JOIN c11 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 13 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c13 a JOIN c12 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 14 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c14 a JOIN c13 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 15 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c15 a JOIN c14 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 16 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c16 a JOIN c15 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 17 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c17 a JOIN c16 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 18 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c18 a JOIN c17 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 19 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c19 a JOIN c18 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 20 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c20 a JOIN c19 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 21 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c21 a JOIN c20 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 22 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c22 a JOIN c21 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 23 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c23 a JOIN c22 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 24 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c24 a JOIN c23 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 25 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c25 a JOIN c24 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 26 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c26 a JOIN c25 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 27 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c27 a JOIN c26 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 28 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c28 a JOIN c27 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 29 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c29 a JOIN c28 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 30 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c30 a JOIN c29 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 31 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c31 a JOIN c30 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 32 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c32 a JOIN c31 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 33 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c33 a JOIN c32 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 34 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c34 a JOIN c33 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 35 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c35 a JOIN c34 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 36 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c36 a JOIN c35 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 37 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c37 a JOIN c36 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 38 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c38 a JOIN c37 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 39 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c39 a JOIN c38 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 40 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c40 a JOIN c39 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 41 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c41 a JOIN c40 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 42 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c42 a JOIN c41 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 43 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c43 a JOIN c42 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 44 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c44 a JOIN c43 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 45 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c45 a JOIN c44 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 46 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c46 a JOIN c45 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 47 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c47 a JOIN c46 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 48 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c48 a JOIN c47 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 49 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c49 a JOIN c48 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 50 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c50 a JOIN c49 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 51 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c51 a JOIN c50 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 52 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c52 a JOIN c51 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 53 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c53 a JOIN c52 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 54 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c54 a JOIN c53 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 55 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c55 a JOIN c54 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 56 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c56 a JOIN c55 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 57 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c57 a JOIN c56 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 58 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c58 a JOIN c57 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 59 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c59 a JOIN c58 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 60 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c60 a JOIN c59 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 61 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c61 a JOIN c60 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 62 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c62 a JOIN c61 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 63 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c63 a JOIN c62 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 64 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c64 a JOIN c63 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 65 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c65 a JOIN c64 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 66 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c66 a JOIN c65 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 67 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c67 a JOIN c66 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 68 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c68 a JOIN c67 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 69 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c69 a JOIN c68 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 70 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c70 a JOIN c69 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 71 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c71 a JOIN c70 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 72 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c72 a JOIN c71 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 73 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c73 a JOIN c72 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 74 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c74 a JOIN c73 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 75 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c75 a JOIN c74 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 76 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c76 a JOIN c75 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 77 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c77 a JOIN c76 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 78 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c78 a JOIN c77 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 79 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c79 a JOIN c78 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 80 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c80 a JOIN c79 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 81 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c81 a JOIN c80 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 82 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c82 a JOIN c81 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 83 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c83 a JOIN c82 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 84 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c84 a JOIN c83 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 85 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c85 a JOIN c84 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 86 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c86 a JOIN c85 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 87 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c87 a JOIN c86 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 88 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c88 a JOIN c87 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 89 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c89 a JOIN c88 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 90 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c90 a JOIN c89 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 91 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c91 a JOIN c90 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 92 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c92 a JOIN c91 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 93 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c93 a JOIN c92 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 94 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c94 a JOIN c93 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 95 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c95 a JOIN c94 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 96 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c96 a JOIN c95 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 97 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c97 a JOIN c96 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 98 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c98 a JOIN c97 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 99 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c99 a JOIN c98 b ON a.id = b.id) AS l1
    UNION ALL
    SELECT 100 AS k, (SELECT sum(abs(a.rank - b.rank)) FROM c100 a JOIN c99 b ON a.id = b.id) AS l1
),
stop AS (SELECT coalesce(min(k) FILTER (WHERE l1 < 1e-5), 100) AS k FROM l1),
final AS (
    SELECT 1 AS k, id, rank FROM c1
    UNION ALL
    SELECT 2 AS k, id, rank FROM c2
    UNION ALL
    SELECT 3 AS k, id, rank FROM c3
    UNION ALL
    SELECT 4 AS k, id, rank FROM c4
    UNION ALL
    SELECT 5 AS k, id, rank FROM c5
    UNION ALL
    SELECT 6 AS k, id, rank FROM c6
    UNION ALL
    SELECT 7 AS k, id, rank FROM c7
    UNION ALL
    SELECT 8 AS k, id, rank FROM c8
    UNION ALL
    SELECT 9 AS k, id, rank FROM c9
    UNION ALL
    SELECT 10 AS k, id, rank FROM c10
    UNION ALL
    SELECT 11 AS k, id, rank FROM c11
    UNION ALL
    SELECT 12 AS k, id, rank FROM c12
    UNION ALL
    SELECT 13 AS k, id, rank FROM c13
    UNION ALL
    SELECT 14 AS k, id, rank FROM c14
    UNION ALL
    SELECT 15 AS k, id, rank FROM c15
    UNION ALL
    SELECT 16 AS k, id, rank FROM c16
    UNION ALL
    SELECT 17 AS k, id, rank FROM c17
    UNION ALL
    SELECT 18 AS k, id, rank FROM c18
    UNION ALL
    SELECT 19 AS k, id, rank FROM c19
    UNION ALL
    SELECT 20 AS k, id, rank FROM c20
    UNION ALL
    SELECT 21 AS k, id, rank FROM c21
    UNION ALL
    SELECT 22 AS k, id, rank FROM c22
    UNION ALL
    SELECT 23 AS k, id, rank FROM c23
    UNION ALL
    SELECT 24 AS k, id, rank FROM c24
    UNION ALL
    SELECT 25 AS k, id, rank FROM c25
    UNION ALL
    SELECT 26 AS k, id, rank FROM c26
    UNION ALL
    SELECT 27 AS k, id, rank FROM c27
    UNION ALL
    SELECT 28 AS k, id, rank FROM c28
    UNION ALL
    SELECT 29 AS k, id, rank FROM c29
    UNION ALL
    SELECT 30 AS k, id, rank FROM c30
    UNION ALL
    SELECT 31 AS k, id, rank FROM c31
    UNION ALL
    SELECT 32 AS k, id, rank FROM c32
    UNION ALL
    SELECT 33 AS k, id, rank FROM c33
    UNION ALL
    SELECT 34 AS k, id, rank FROM c34
    UNION ALL
    SELECT 35 AS k, id, rank FROM c35
    UNION ALL
    SELECT 36 AS k, id, rank FROM c36
    UNION ALL
    SELECT 37 AS k, id, rank FROM c37
    UNION ALL
    SELECT 38 AS k, id, rank FROM c38
    UNION ALL
    SELECT 39 AS k, id, rank FROM c39
    UNION ALL
    SELECT 40 AS k, id, rank FROM c40
    UNION ALL
    SELECT 41 AS k, id, rank FROM c41
    UNION ALL
    SELECT 42 AS k, id, rank FROM c42
    UNION ALL
    SELECT 43 AS k, id, rank FROM c43
    UNION ALL
    SELECT 44 AS k, id, rank FROM c44
    UNION ALL
    SELECT 45 AS k, id, rank FROM c45
    UNION ALL
    SELECT 46 AS k, id, rank FROM c46
    UNION ALL
    SELECT 47 AS k, id, rank FROM c47
    UNION ALL
    SELECT 48 AS k, id, rank FROM c48
    UNION ALL
    SELECT 49 AS k, id, rank FROM c49
    UNION ALL
    SELECT 50 AS k, id, rank FROM c50
    UNION ALL
    SELECT 51 AS k, id, rank FROM c51
    UNION ALL
    SELECT 52 AS k, id, rank FROM c52
    UNION ALL
    SELECT 53 AS k, id, rank FROM c53
    UNION ALL
    SELECT 54 AS k, id, rank FROM c54
    UNION ALL
    SELECT 55 AS k, id, rank FROM c55
    UNION ALL
    SELECT 56 AS k, id, rank FROM c56
    UNION ALL
    SELECT 57 AS k, id, rank FROM c57
    UNION ALL
    SELECT 58 AS k, id, rank FROM c58
    UNION ALL
    SELECT 59 AS k, id, rank FROM c59
    UNION ALL
    SELECT 60 AS k, id, rank FROM c60
    UNION ALL
    SELECT 61 AS k, id, rank FROM c61
    UNION ALL
    SELECT 62 AS k, id, rank FROM c62
    UNION ALL
    SELECT 63 AS k, id, rank FROM c63
    UNION ALL
    SELECT 64 AS k, id, rank FROM c64
    UNION ALL
    SELECT 65 AS k, id, rank FROM c65
    UNION ALL
    SELECT 66 AS k, id, rank FROM c66
    UNION ALL
    SELECT 67 AS k, id, rank FROM c67
    UNION ALL
    SELECT 68 AS k, id, rank FROM c68
    UNION ALL
    SELECT 69 AS k, id, rank FROM c69
    UNION ALL
    SELECT 70 AS k, id, rank FROM c70
    UNION ALL
    SELECT 71 AS k, id, rank FROM c71
    UNION ALL
    SELECT 72 AS k, id, rank FROM c72
    UNION ALL
    SELECT 73 AS k, id, rank FROM c73
    UNION ALL
    SELECT 74 AS k, id, rank FROM c74
    UNION ALL
    SELECT 75 AS k, id, rank FROM c75
    UNION ALL
    SELECT 76 AS k, id, rank FROM c76
    UNION ALL
    SELECT 77 AS k, id, rank FROM c77
    UNION ALL
    SELECT 78 AS k, id, rank FROM c78
    UNION ALL
    SELECT 79 AS k, id, rank FROM c79
    UNION ALL
    SELECT 80 AS k, id, rank FROM c80
    UNION ALL
    SELECT 81 AS k, id, rank FROM c81
    UNION ALL
    SELECT 82 AS k, id, rank FROM c82
    UNION ALL
    SELECT 83 AS k, id, rank FROM c83
    UNION ALL
    SELECT 84 AS k, id, rank FROM c84
    UNION ALL
    SELECT 85 AS k, id, rank FROM c85
    UNION ALL
    SELECT 86 AS k, id, rank FROM c86
    UNION ALL
    SELECT 87 AS k, id, rank FROM c87
    UNION ALL
    SELECT 88 AS k, id, rank FROM c88
    UNION ALL
    SELECT 89 AS k, id, rank FROM c89
    UNION ALL
    SELECT 90 AS k, id, rank FROM c90
    UNION ALL
    SELECT 91 AS k, id, rank FROM c91
    UNION ALL
    SELECT 92 AS k, id, rank FROM c92
    UNION ALL
    SELECT 93 AS k, id, rank FROM c93
    UNION ALL
    SELECT 94 AS k, id, rank FROM c94
    UNION ALL
    SELECT 95 AS k, id, rank FROM c95
    UNION ALL
    SELECT 96 AS k, id, rank FROM c96
    UNION ALL
    SELECT 97 AS k, id, rank FROM c97
    UNION ALL
    SELECT 98 AS k, id, rank FROM c98
    UNION ALL
    SELECT 99 AS k, id, rank FROM c99
    UNION ALL
    SELECT 100 AS k, id, rank FROM c100
),
picked AS (SELECT f.id, f.rank, f.k FROM final f JOIN stop s ON f.k = s.k)
SELECT id AS page, rank, k::INTEGER AS rounds FROM picked
