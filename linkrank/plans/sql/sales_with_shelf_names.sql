SELECT b.title, b.sale_day, b.copies, b.shelf_id, s.shelf_name
FROM book_days b LEFT JOIN shelf_names s ON b.shelf_id = s.shelf_id
