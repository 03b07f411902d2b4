WITH rows AS (SELECT DISTINCT matrix_id, row_id, cells FROM adjacency_rows),
per_row AS (
    SELECT matrix_id, row_id, count(*) AS lists, bool_or(cells IS NULL) AS null_row,
           min(len(cells)) AS min_len, max(len(cells)) AS max_len,
           bool_or(coalesce(len(list_filter(cells, lambda x: x IS NULL OR x NOT IN (0, 1))) > 0, false)) AS bad_cell
    FROM rows GROUP BY matrix_id, row_id
),
per_matrix AS (
    SELECT matrix_id, count(*) AS n, min(row_id) AS lo, max(row_id) AS hi, max(lists) AS lists,
           bool_or(null_row) AS null_row, min(min_len) AS min_len, max(max_len) AS max_len, bool_or(bad_cell) AS bad_cell
    FROM per_row GROUP BY matrix_id
),
faults AS (
    SELECT matrix_id, 'missing_row' AS reason FROM per_matrix WHERE lo <> 0 OR hi <> n - 1
    UNION ALL SELECT matrix_id, 'conflicting_rows' FROM per_matrix WHERE lists > 1
    UNION ALL SELECT matrix_id, 'null_row' FROM per_matrix WHERE null_row
    UNION ALL SELECT matrix_id, 'wrong_length' FROM per_matrix WHERE min_len <> n OR max_len <> n
    UNION ALL SELECT matrix_id, 'bad_cell' FROM per_matrix WHERE bad_cell
)
SELECT matrix_id, reason FROM faults
