SELECT s.shelf_name, sum(b.copies)::BIGINT AS total_copies, count(DISTINCT b.title)::BIGINT AS titles
FROM book_days b LEFT JOIN shelf_names s ON b.shelf_id = s.shelf_id
WHERE b.copies IS NOT NULL
GROUP BY s.shelf_name
