WITH last_sales AS (
    SELECT product_id, max(sale_date) AS last_sale_date,
           (max(max(sale_date)) OVER () - max(sale_date))::INT AS idle_days
    FROM clean_sales GROUP BY product_id
)
SELECT product_id, i.category, current_stock_estimate, last_sale_date, idle_days,
       (current_stock_estimate * cost_price)::DECIMAL(36, 5) AS stock_value
FROM inventory_snapshot i
JOIN dim_product USING (product_id) LEFT JOIN last_sales USING (product_id)
WHERE current_stock_estimate > 0 AND coalesce(idle_days, 90) >= 90
