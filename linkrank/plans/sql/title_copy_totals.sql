SELECT title, sum(copies)::BIGINT AS total_copies
FROM book_days WHERE title IS NOT NULL AND copies IS NOT NULL
GROUP BY title
