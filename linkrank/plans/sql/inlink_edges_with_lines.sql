WITH toks AS (
    SELECT line_no, regexp_extract_all(line, '[^\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tk
    FROM inlink_lines
)
SELECT src, dst, line_no FROM (SELECT line_no, tk[1] AS dst, unnest(tk[2:]) AS src FROM toks WHERE len(tk) > 1)
