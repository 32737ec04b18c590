-- The units of each product with earlier sales in the latest four weeks, and in the four before.
SELECT product_id,
       coalesce(sum(quantity) FILTER (age < 28), 0)::DECIMAL(22, 3) AS actual_units,
       coalesce(sum(quantity) FILTER (age // 28 = 1), 0)::DECIMAL(22, 3) AS previous_units
FROM (SELECT *, max(sale_date) OVER () - sale_date AS age FROM clean_sales)
GROUP BY ALL
HAVING max(age) >= 28
