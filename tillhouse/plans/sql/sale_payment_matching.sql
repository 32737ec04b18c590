WITH paid AS (
    SELECT sale_id, count(*) AS n, sum(amount) AS total, max(transaction_date) AS last_date,
           bool_or(amount IS NULL) AS has_unknown
    FROM fact_payments GROUP BY ALL
)
SELECT sale_id, sale_date, sales_amount, coalesce(n, 0) AS payment_count,
       coalesce(total, 0)::DECIMAL(22, 2) AS paid_amount, last_date AS last_payment_date,
       CASE WHEN s.sale_id IS NULL THEN 'NO_SALE'
            WHEN payment_method = 'CREDIT' AND n IS NULL THEN 'ON_CREDIT'
            WHEN payment_method = 'CREDIT' THEN 'CREDIT_PAID'
            WHEN n IS NULL THEN 'UNPAID'
            WHEN sales_amount IS NULL OR has_unknown THEN 'UNKNOWN'
            WHEN abs(sales_amount - total) <= 1 THEN 'MATCHED'
            WHEN total < sales_amount THEN 'SHORT'
            ELSE 'OVER' END AS outcome
FROM clean_sales s FULL JOIN paid USING (sale_id)
