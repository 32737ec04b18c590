-- Every raw product row, typed.
SELECT row_seq, load_date, $text(product_id) AS product_id, $text(product_name) AS product_name,
       $text(category) AS category, $money(cost_price) AS cost_price,
       $money(selling_price) AS selling_price, $whole(reorder_level) AS reorder_level
FROM raw_products
