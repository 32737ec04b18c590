WITH sold AS (
    SELECT customer_id, sale_date AS date, sum(sales_amount) AS amount FROM clean_sales
    WHERE payment_method = 'CREDIT' GROUP BY ALL
), booked AS (
    SELECT customer_id, credit_date AS date, sum(credit_amount) AS amount
    FROM fact_credit GROUP BY ALL
)
SELECT customer_id, date, coalesce(sold.amount, 0)::DECIMAL(22, 2) AS sales_total,
       coalesce(booked.amount, 0)::DECIMAL(22, 2) AS ledger_total,
       (sales_total - ledger_total)::DECIMAL(22, 2) AS difference
FROM sold FULL JOIN booked USING (customer_id, date)
WHERE abs(difference) > 1
