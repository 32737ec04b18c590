WITH days AS (
    SELECT product_id, date, coalesce(sum(bought), 0)::DECIMAL(22, 3) AS units_in,
           coalesce(sum(sold), 0)::DECIMAL(22, 3) AS units_out
    FROM (
        SELECT product_id, purchase_date AS date, quantity AS bought, NULL AS sold
        FROM stated_purchases
        UNION ALL SELECT product_id, sale_date, NULL, quantity FROM clean_sales
    )
    GROUP BY ALL
), histories AS (
    SELECT *, list(units_in - units_out) OVER (PARTITION BY product_id ORDER BY date) AS changes
    FROM days
)
SELECT * EXCLUDE (changes), list_sum(changes)::DECIMAL(22, 3) AS book_stock,
       list_reduce(list_prepend(0, changes), lambda stock, change: greatest(stock + change, 0))
           ::DECIMAL(22, 3) AS shelf_stock
FROM histories
