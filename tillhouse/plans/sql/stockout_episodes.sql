WITH marked AS (
    SELECT product_id, date, units_out, book_stock, max(date) OVER () + 1 AS after_ledger,
           min(date) FILTER (book_stock > 0) OVER (PARTITION BY product_id ORDER BY date DESC)
               AS restock_date
    FROM daily_stock_ledger
)
SELECT product_id, min(date) AS start_date, restock_date,
       (coalesce(restock_date, after_ledger) - min(date))::INT AS days_out,
       min(book_stock) AS lowest_stock, sum(units_out)::DECIMAL(22, 3) AS units_sold
FROM marked
WHERE book_stock <= 0
GROUP BY product_id, restock_date, after_ledger
