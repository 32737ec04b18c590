-- Each named customer's recency, number of visits and spend.
SELECT customer_id,
       ((SELECT max(sale_date) FROM clean_sales) - max(sale_date))::INT AS recency_days,
       count(DISTINCT sale_date) AS visit_days,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM clean_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
