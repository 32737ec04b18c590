WITH bought AS (SELECT product_id, sum(quantity) AS units FROM fact_purchases GROUP BY ALL),
sold AS (SELECT product_id, sum(quantity) AS units FROM clean_sales GROUP BY ALL),
totals AS (
    SELECT p.product_id, product_name, category, coalesce(reorder_level, 0) AS reorder_level,
           coalesce(bought.units, 0)::DECIMAL(22, 3) AS units_purchased,
           coalesce(sold.units, 0)::DECIMAL(22, 3) AS units_sold,
           (SELECT coalesce(max(sale_date) - min(sale_date) + 1, 1) FROM clean_sales) AS span
    FROM dim_product p LEFT JOIN bought USING (product_id) LEFT JOIN sold USING (product_id)
)
SELECT * EXCLUDE (span),
       greatest(units_purchased - units_sold, 0)::DECIMAL(22, 3) AS current_stock_estimate,
       units_sold::DOUBLE / span AS avg_daily_sales,
       if(units_sold = 0, 9999, current_stock_estimate::DOUBLE / avg_daily_sales)
           AS estimated_days_remaining,
       CASE WHEN estimated_days_remaining <= 3 THEN 'CRITICAL'
            WHEN estimated_days_remaining <= 7 THEN 'LOW'
            WHEN current_stock_estimate <= reorder_level THEN 'REORDER'
            ELSE 'HEALTHY' END AS stock_status
FROM totals
