WITH stored AS (
    SELECT strftime(sale_date, '%Y-%m') AS month, sales_amount AS revenue,
           sales_amount - quantity::DECIMAL(24, 3) * cost_price AS gross_profit
    FROM closed_sales LEFT JOIN dim_product USING (product_id)
    WHERE month < '2026-08'
    UNION ALL
    SELECT month, revenue, gross_profit FROM categorised_sales WHERE month >= '2026-08'
), stored_months AS (
    SELECT month, count(*) AS n, sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
    FROM stored GROUP BY ALL
), complete_months AS (SELECT month, count(*) AS n FROM categorised_sales GROUP BY ALL)
SELECT month, coalesce(s.n, 0) AS sale_count, coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue,
       coalesce(gross_profit, 0)::DECIMAL(36, 5) AS gross_profit,
       coalesce(c.n, 0) - sale_count AS pending_sales
FROM stored_months s FULL JOIN complete_months c USING (month)
