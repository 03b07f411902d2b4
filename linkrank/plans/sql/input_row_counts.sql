SELECT 'inlink_lines' AS table_name, count(*)::BIGINT AS row_count FROM inlink_lines
UNION ALL SELECT 'prior_ranks', count(*) FROM prior_ranks
UNION ALL SELECT 'adjacency_rows', count(*) FROM adjacency_rows
UNION ALL SELECT 'text_lines', count(*) FROM text_lines
UNION ALL SELECT 'number_lines', count(*) FROM number_lines
UNION ALL SELECT 'book_days', count(*) FROM book_days
UNION ALL SELECT 'stock_counts', count(*) FROM stock_counts
UNION ALL SELECT 'shelf_names', count(*) FROM shelf_names
UNION ALL SELECT 'cell_puts', count(*) FROM cell_puts
