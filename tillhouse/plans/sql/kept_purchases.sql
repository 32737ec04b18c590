-- Clean purchases with filled costs and recomputed amounts, and their landing columns.
SELECT s.* REPLACE (
    coalesce(s.unit_cost, p.cost_price) AS unit_cost,
    (s.quantity::DECIMAL(24, 3) * coalesce(s.unit_cost, p.cost_price))::DECIMAL(26, 5)
        AS purchase_amount
)
FROM stated_purchases s LEFT JOIN dim_product p ON p.product_id = s.product_id
