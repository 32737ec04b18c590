-- Every raw customer row, with missing values as null.
SELECT row_seq, load_date, $text(customer_id) AS customer_id, $text(customer_name) AS customer_name,
       $text(phone) AS phone, $text(customer_type) AS customer_type
FROM raw_customers
