SELECT product_id, coalesce(sum(quantity), 0)::DECIMAL(22, 3) AS units,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM clean_sales
GROUP BY ALL
ORDER BY revenue DESC, product_id
LIMIT 10
