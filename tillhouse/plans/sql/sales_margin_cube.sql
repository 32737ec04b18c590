SELECT grouping(month, category, customer_type)::INT AS level, month, category, customer_type,
       count(*) AS sale_count, coalesce(sum(quantity), 0)::DECIMAL(22, 3) AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(gross_profit), 0)::DECIMAL(36, 5) AS gross_profit,
       count(DISTINCT s.customer_id) AS customers
FROM categorised_sales s LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
GROUP BY CUBE (month, category, customer_type)
HAVING count(*) > 0
