WITH linked AS (
    SELECT transaction_date, amount, sale_date, payment_method IS NOT DISTINCT FROM 'CREDIT' AS owed
    FROM fact_payments LEFT JOIN clean_sales USING (sale_id)
), causes AS (
    SELECT sale_date AS date, if(outcome = 'UNPAID', 'unpaid', 'wrong_amount') AS cause,
           coalesce(sales_amount, 0) - paid_amount AS amount
    FROM sale_payment_matching WHERE outcome NOT IN ('NO_SALE', 'ON_CREDIT', 'CREDIT_PAID')
    UNION ALL
    SELECT sale_date, 'timing', amount FROM linked WHERE NOT owed AND sale_date <> transaction_date
    UNION ALL SELECT transaction_date, 'timing', -amount
    FROM linked WHERE NOT owed AND sale_date <> transaction_date
    UNION ALL SELECT transaction_date, 'no_sale', -amount FROM linked WHERE sale_date IS NULL
    UNION ALL SELECT transaction_date, 'credit_paid', -amount FROM linked WHERE owed
)
SELECT date, difference,
       coalesce(sum(amount) FILTER (cause = 'unpaid'), 0)::DECIMAL(22, 2) AS unpaid,
       coalesce(sum(amount) FILTER (cause = 'wrong_amount'), 0)::DECIMAL(22, 2) AS wrong_amount,
       coalesce(sum(amount) FILTER (cause = 'timing'), 0)::DECIMAL(22, 2) AS timing,
       coalesce(sum(amount) FILTER (cause = 'no_sale'), 0)::DECIMAL(22, 2) AS no_sale,
       coalesce(sum(amount) FILTER (cause = 'credit_paid'), 0)::DECIMAL(22, 2) AS credit_paid
FROM payment_reconciliation LEFT JOIN causes USING (date)
GROUP BY ALL
