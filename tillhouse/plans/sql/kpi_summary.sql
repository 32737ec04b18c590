SELECT (SELECT coalesce(sum(revenue), 0) FROM fact_sales)::DECIMAL(22, 2) AS total_revenue,
       (SELECT coalesce(sum(gross_profit), 0) FROM fact_sales)::DECIMAL(36, 5)
           AS total_gross_profit,
       (SELECT coalesce(sum(outstanding_amount), 0) FROM fact_credit)::DECIMAL(22, 2)
           AS total_outstanding,
       (SELECT count(*) FROM inventory_snapshot
        WHERE stock_status IN ('CRITICAL', 'LOW', 'REORDER')) AS low_stock_items
