WITH old_entries AS (
    SELECT sale_date AS date, sales_amount AS sold, NULL AS paid FROM closed_sales
    WHERE payment_method IS DISTINCT FROM 'CREDIT'
    UNION ALL
    SELECT transaction_date, NULL, amount FROM typed_payments
    WHERE is_valid AND load_date <= DATE '2026-08-31'
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY transaction_id)
), old_days AS (
    SELECT date, coalesce(sum(sold), 0) AS sold, coalesce(sum(paid), 0) AS paid
    FROM old_entries GROUP BY ALL
)
SELECT date,
       CASE WHEN sold IS NULL THEN 'NEW' WHEN status IS NULL THEN 'REMOVED' ELSE 'RESTATED' END
           AS change,
       (sold - paid)::DECIMAL(22, 2) AS old_difference,
       CASE WHEN abs(sold - paid) <= 1 THEN 'RECONCILED' WHEN sold IS NOT NULL THEN 'MISMATCH' END
           AS old_status,
       sales_total, payment_total, difference, status
FROM old_days FULL JOIN payment_reconciliation USING (date)
WHERE sold IS DISTINCT FROM sales_total OR paid IS DISTINCT FROM payment_total
