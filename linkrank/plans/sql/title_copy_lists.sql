SELECT title, list_sort(list(copies)) AS copies
FROM book_days WHERE title IS NOT NULL AND copies IS NOT NULL
GROUP BY title
