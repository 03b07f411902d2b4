SELECT b.title, b.sale_day, b.copies, s.counted_on, s.on_hand
FROM book_days b JOIN stock_counts s ON b.title = s.title
