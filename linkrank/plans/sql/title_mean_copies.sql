SELECT title, avg(copies)::DOUBLE AS mean_copies
FROM book_days WHERE title IS NOT NULL AND copies IS NOT NULL
GROUP BY title
