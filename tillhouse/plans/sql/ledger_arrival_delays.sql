WITH dated AS (
    SELECT 'sales' AS dataset, row_seq, sale_date AS entry_date FROM typed_sales
    UNION ALL SELECT 'payments', row_seq, transaction_date FROM typed_payments
    UNION ALL SELECT 'purchases', row_seq, purchase_date FROM typed_purchases
    UNION ALL SELECT 'credit', row_seq, credit_date FROM typed_credit
), delays AS (
    SELECT dataset, (load_date - entry_date)::INT AS delay_days,
           cume_dist() OVER (PARTITION BY dataset ORDER BY load_date - entry_date) AS share
    FROM judged_rows JOIN dated USING (dataset, row_seq)
    WHERE is_kept
)
SELECT dataset, delay_days, count(*) AS entries, max(share) AS share_arrived
FROM delays
GROUP BY ALL
