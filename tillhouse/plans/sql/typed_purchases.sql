-- Every raw purchase, typed and validated.
SELECT *,
       purchase_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL
           AND coalesce(quantity, 1) > 0 AS is_valid
FROM (
    SELECT row_seq, load_date, $text(purchase_id) AS purchase_id,
           $day(purchase_date) AS purchase_date, $text(supplier_id) AS supplier_id,
           $text(product_id) AS product_id, $quantity(quantity) AS quantity,
           $money(unit_cost) AS unit_cost, $money(purchase_amount) AS purchase_amount
    FROM raw_purchases
)
