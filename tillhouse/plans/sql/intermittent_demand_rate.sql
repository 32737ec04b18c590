WITH days AS (
    SELECT product_id, sale_date, sum(quantity)::DOUBLE AS size, min(sale_date) OVER () - 1 AS eve
    FROM clean_sales WHERE quantity IS NOT NULL
    GROUP BY product_id, sale_date
), gaps AS (
    SELECT *,
           (sale_date - lag(sale_date, 1, eve) OVER (PARTITION BY product_id ORDER BY sale_date))
               ::DOUBLE AS gap
    FROM days
)
SELECT product_id, count(*) AS demand_days,
       list_reduce(list(size ORDER BY sale_date), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_size,
       list_reduce(list(gap ORDER BY sale_date), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_rate
FROM gaps
GROUP BY product_id
