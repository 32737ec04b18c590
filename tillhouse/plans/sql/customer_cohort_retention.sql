WITH visits AS (
    SELECT customer_id, sale_date, sales_amount,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS joined
    FROM clean_sales WHERE customer_id IS NOT NULL
), grid AS (
    SELECT joined, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(
               0, date_diff('month', joined, (SELECT max(sale_date) FROM visits))
           ))::INT AS months_since
    FROM visits GROUP BY joined
)
SELECT strftime(g.joined, '%Y-%m') AS cohort, months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM grid g LEFT JOIN visits v
    ON v.joined = g.joined AND date_diff('month', v.joined, sale_date) = months_since
GROUP BY g.joined, months_since, cohort_size
