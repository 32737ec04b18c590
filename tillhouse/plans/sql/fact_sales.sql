SELECT s.*, p.cost_price, sales_amount AS revenue,
       (quantity::DECIMAL(24, 3) * cost_price)::DECIMAL(26, 5) AS cogs,
       (revenue - cogs)::DECIMAL(26, 5) AS gross_profit,
       strftime(sale_date, '%Y%m%d')::INT AS date_id
FROM clean_sales s LEFT JOIN dim_product p ON p.product_id = s.product_id
