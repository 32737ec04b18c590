SELECT 'daily_revenue' AS panel, (row_number() OVER (ORDER BY sale_date))::INT AS position,
       sale_date::VARCHAR AS label, revenue::DOUBLE AS value
FROM daily_revenue
UNION ALL
SELECT 'top_products_by_revenue', (row_number() OVER (ORDER BY revenue DESC, product_id))::INT,
       product_id, revenue
FROM top_products_by_revenue
UNION ALL
SELECT 'inventory_risk', (row_number() OVER (ORDER BY estimated_days_remaining, product_id))::INT,
       product_id, estimated_days_remaining
FROM inventory_risk
UNION ALL
SELECT 'largest_reconciliation_gaps',
       (row_number() OVER (ORDER BY abs(difference) DESC, date))::INT,
       date::VARCHAR, difference
FROM largest_reconciliation_gaps
UNION ALL
SELECT 'credit_aging', (row_number() OVER (ORDER BY outstanding DESC, customer_id))::INT,
       customer_id, outstanding
FROM credit_aging
UNION ALL
SELECT 'festival_leaderboard',
       (row_number() OVER (ORDER BY demand_change_pct DESC, festival_seq, product_id))::INT,
       product_id, demand_change_pct
FROM festival_leaderboard
UNION ALL
SELECT 'kpi_summary', unnest([1, 2, 3, 4]),
       unnest(['total_revenue', 'total_gross_profit', 'total_outstanding', 'low_stock_items']),
       unnest([total_revenue::DOUBLE, total_gross_profit, total_outstanding, low_stock_items])
FROM kpi_summary
