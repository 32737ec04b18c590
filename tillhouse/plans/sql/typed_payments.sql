-- Every raw payment, typed and validated.
SELECT *,
       transaction_id IS NOT NULL AND sale_id IS NOT NULL AND transaction_date IS NOT NULL
           AND coalesce(amount, 1) > 0 AS is_valid
FROM (
    SELECT row_seq, load_date, $text(transaction_id) AS transaction_id, $text(sale_id) AS sale_id,
           $day(transaction_date) AS transaction_date, $money(amount) AS amount,
           $text(status) AS status
    FROM raw_payments
)
