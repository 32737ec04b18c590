-- Every raw credit entry, typed and validated, with its balance.
SELECT *,
       credit_id IS NOT NULL AND customer_id IS NOT NULL AND credit_date IS NOT NULL
           AND coalesce(credit_amount, 1) > 0 AS is_valid,
       if(credit_amount < amount_paid, 0, credit_amount - amount_paid)::DECIMAL(13, 2)
           AS outstanding_amount
FROM (
    SELECT row_seq, load_date, $text(credit_id) AS credit_id, $text(customer_id) AS customer_id,
           $day(credit_date) AS credit_date, $day(due_date) AS due_date,
           $money(credit_amount) AS credit_amount, coalesce($money(amount_paid), 0) AS amount_paid
    FROM raw_credit
)
