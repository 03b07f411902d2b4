WITH last AS (
    SELECT title, counted_on, on_hand FROM stock_counts WHERE title IS NOT NULL AND on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY counted_on DESC NULLS LAST, on_hand) = 1
),
sales AS (SELECT title, sale_day, copies FROM book_days WHERE title IS NOT NULL AND copies IS NOT NULL),
sold AS (
    SELECT title, coalesce(sum(copies) FILTER (counted_on IS NULL OR sale_day > counted_on), 0)::BIGINT AS sold_since
    FROM sales FULL JOIN last USING (title) GROUP BY title
)
SELECT title, counted_on, on_hand, sold_since, on_hand - sold_since AS remaining FROM sold LEFT JOIN last USING (title)
