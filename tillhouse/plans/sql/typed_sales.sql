-- Every raw sale, typed and validated.
SELECT *,
       sale_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
           AND coalesce(quantity, 1) > 0 AND coalesce(sales_amount, 1) > 0 AS is_valid
FROM (
    SELECT row_seq, load_date, $text(sale_id) AS sale_id, $day(sale_date) AS sale_date,
           $text(product_id) AS product_id, $text(customer_id) AS customer_id,
           $quantity(quantity) AS quantity,
           coalesce($money(discount_per_unit), 0) AS discount_per_unit,
           $money(sales_amount) AS sales_amount, $text(payment_method) AS payment_method
    FROM raw_sales
)
