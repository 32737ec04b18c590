-- Each product's last master row of every night.
SELECT product_id, load_date, cost_price, selling_price FROM typed_products
WHERE product_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, load_date)
