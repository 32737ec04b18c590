WITH costs AS (
    SELECT * FROM kept_purchases WHERE unit_cost IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, purchase_date)
)
SELECT sale_id, sale_date, s.product_id, purchase_id,
       coalesce(c.unit_cost, cost_price) AS unit_cost,
       (sales_amount - s.quantity::DECIMAL(24, 3) * coalesce(c.unit_cost, cost_price))
           ::DECIMAL(26, 5) AS latest_profit,
       (latest_profit - gross_profit)::DECIMAL(26, 5) AS profit_change
FROM fact_sales s ASOF LEFT JOIN costs c
    ON c.product_id = s.product_id AND s.sale_date >= c.purchase_date
