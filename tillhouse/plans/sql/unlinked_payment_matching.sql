WITH unlinked AS (
    SELECT * FROM typed_payments ANTI JOIN fact_payments USING (transaction_id)
    WHERE sale_id IS NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
        AND amount > 0
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY transaction_id)
), payment_queue AS (
    SELECT transaction_id, transaction_date, amount,
           row_number() OVER (PARTITION BY transaction_date, amount ORDER BY row_seq) AS place
    FROM unlinked
), sale_queue AS (
    SELECT sale_id, sale_date AS transaction_date, sales_amount AS amount,
           row_number() OVER (PARTITION BY sale_date, sales_amount ORDER BY row_seq) AS place
    FROM kept_sales ANTI JOIN fact_payments USING (sale_id)
    WHERE payment_method IS DISTINCT FROM 'CREDIT'
), lengths AS (SELECT transaction_date, amount, count(*) AS n FROM sale_queue GROUP BY ALL)
SELECT transaction_id, transaction_date, amount, sale_id, coalesce(n, 0) AS candidates
FROM payment_queue
LEFT JOIN sale_queue USING (transaction_date, amount, place)
LEFT JOIN lengths USING (transaction_date, amount)
