SELECT title FROM book_days
