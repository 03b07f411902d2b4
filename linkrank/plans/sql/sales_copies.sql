SELECT copies FROM book_days
