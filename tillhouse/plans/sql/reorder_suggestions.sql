WITH recent AS (
    SELECT product_id, sum(quantity) AS units FROM clean_sales
    WHERE sale_date >= (SELECT max(sale_date) - 27 FROM clean_sales)
    GROUP BY ALL
), terms AS (
    SELECT DISTINCT ON (product_id) product_id, supplier_id, unit_cost FROM kept_purchases
    WHERE supplier_id IS NOT NULL AND unit_cost IS NOT NULL
    ORDER BY purchase_date DESC, row_seq DESC
)
SELECT product_id, stock_status, current_stock_estimate,
       coalesce(units, 0)::DECIMAL(22, 3) AS recent_units,
       ceil(recent_units + reorder_level - current_stock_estimate)::BIGINT AS order_units,
       supplier_id, unit_cost, (order_units * unit_cost)::DECIMAL(32, 2) AS order_value
FROM inventory_snapshot LEFT JOIN recent USING (product_id) LEFT JOIN terms USING (product_id)
WHERE product_id IS NOT NULL AND stock_status <> 'HEALTHY' AND order_units > 0
