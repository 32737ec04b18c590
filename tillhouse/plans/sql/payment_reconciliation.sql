WITH sold AS (
    SELECT sale_date AS date, sum(sales_amount) AS amount FROM clean_sales
    WHERE payment_method IS DISTINCT FROM 'CREDIT'
    GROUP BY ALL
), paid AS (SELECT transaction_date AS date, sum(amount) AS amount FROM fact_payments GROUP BY ALL)
SELECT date, coalesce(sold.amount, 0)::DECIMAL(22, 2) AS sales_total,
       coalesce(paid.amount, 0)::DECIMAL(22, 2) AS payment_total,
       (sales_total - payment_total)::DECIMAL(22, 2) AS difference,
       if(abs(difference) <= 1, 'RECONCILED', 'MISMATCH') AS status
FROM sold FULL JOIN paid USING (date)
