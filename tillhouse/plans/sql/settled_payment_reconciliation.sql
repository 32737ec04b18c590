WITH paid AS (
    SELECT transaction_date AS date, sum(amount) FILTER (status = 'SUCCESS') AS settled,
           sum(amount) FILTER (status = 'FAILED') AS failed
    FROM fact_payments GROUP BY ALL
)
SELECT date, sales_total, coalesce(settled, 0)::DECIMAL(22, 2) AS payment_total,
       coalesce(failed, 0)::DECIMAL(22, 2) AS failed_total,
       (r.payment_total - coalesce(settled, 0) - failed_total)::DECIMAL(22, 2) AS undecided_total,
       (sales_total - coalesce(settled, 0))::DECIMAL(22, 2) AS difference,
       if(abs(sales_total - coalesce(settled, 0)) <= 1, 'RECONCILED', 'MISMATCH') AS status
FROM payment_reconciliation r LEFT JOIN paid USING (date)
