WITH grid AS (
    SELECT category, unnest((
        SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM clean_sales
    ))::DATE AS date
    FROM (SELECT DISTINCT category FROM categorised_sales)
), days AS (
    SELECT g.category, date, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM grid g LEFT JOIN categorised_sales s
        ON s.category IS NOT DISTINCT FROM g.category AND sale_date = date
    GROUP BY ALL
)
SELECT *,
       avg(revenue) OVER (PARTITION BY category ORDER BY date ROWS 6 PRECEDING) AS avg_7d,
       avg(revenue) OVER (PARTITION BY category ORDER BY date ROWS 27 PRECEDING) AS avg_28d,
       (sum(revenue) OVER (PARTITION BY category, last_day(date) ORDER BY date))::DECIMAL(22, 2)
           AS month_to_date,
       lag(revenue, 364) OVER (PARTITION BY category ORDER BY date) AS revenue_year_ago
FROM days
