SELECT d.*, r.revenue
FROM festival_demand d LEFT JOIN (
    SELECT product_id, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM clean_sales GROUP BY ALL
) r ON r.product_id = d.product_id
ORDER BY demand_change_pct DESC NULLS LAST, festival_seq, d.product_id NULLS LAST
LIMIT 20
