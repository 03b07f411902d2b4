SELECT title, list(copies ORDER BY copies DESC, sale_day NULLS LAST)[1:3] AS best_copies,
       list(sale_day ORDER BY copies DESC, sale_day NULLS LAST)[1:3] AS best_days
FROM book_days WHERE title IS NOT NULL AND copies IS NOT NULL
GROUP BY title
