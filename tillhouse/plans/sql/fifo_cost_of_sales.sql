WITH lots AS (
    SELECT product_id, unit_cost,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY purchase_date, row_seq) AS upto,
           upto - quantity AS since
    FROM kept_purchases WHERE quantity IS NOT NULL AND unit_cost IS NOT NULL
), demands AS (
    SELECT sale_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY sale_date, row_seq) AS upto,
           upto - quantity AS since
    FROM kept_sales WHERE quantity IS NOT NULL
), takings AS (
    SELECT sale_id, unit_cost,
           (least(d.upto, l.upto) - greatest(d.since, l.since))::DECIMAL(24, 3) AS taken
    FROM demands d JOIN lots l
        ON l.product_id = d.product_id AND l.since < d.upto AND d.since < l.upto
)
SELECT sale_id, product_id, quantity, count(taken) AS lots_used,
       coalesce(sum(taken * unit_cost), 0)::DECIMAL(36, 5) AS fifo_cogs,
       (quantity - coalesce(sum(taken), 0))::DECIMAL(12, 3) AS uncovered_units
FROM demands LEFT JOIN takings USING (sale_id)
GROUP BY sale_id, product_id, quantity
