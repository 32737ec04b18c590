SELECT sale_date, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM clean_sales
GROUP BY ALL
ORDER BY sale_date
