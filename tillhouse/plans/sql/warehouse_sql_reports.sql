(
    SELECT 'top_products' AS report, product_id AS label, sum(revenue)::DOUBLE AS value
    FROM fact_sales GROUP BY product_id ORDER BY sum(revenue) DESC NULLS LAST, product_id LIMIT 10
)
UNION ALL SELECT 'weekly_revenue_profit', year_week, gross_profit FROM weekly_revenue_profit
UNION ALL SELECT 'outstanding_by_customer', customer_id, outstanding FROM outstanding_by_customer
UNION ALL SELECT 'stockout_risk', product_id, estimated_days_remaining FROM stockout_risk
UNION ALL SELECT 'reconciliation_mismatches', date::VARCHAR, difference
FROM reconciliation_mismatches
