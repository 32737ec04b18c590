WITH products AS (
    SELECT product_id, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM clean_sales GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS running,
           nullif(sum(revenue) OVER (), 0) AS whole
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, running::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN running - revenue < 0.8 * whole THEN 'A'
            WHEN running - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
