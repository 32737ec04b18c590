WITH days AS (
    SELECT full_date AS date,
           (SELECT coalesce(sum(sales_amount), 0) FROM clean_sales
            WHERE sale_date = full_date)::DECIMAL(22, 2) AS revenue,
           (SELECT coalesce(sum(amount), 0) FROM fact_payments
            WHERE transaction_date = full_date)::DECIMAL(22, 2) AS received,
           (SELECT coalesce(sum(purchase_amount), 0) FROM fact_purchases
            WHERE purchase_date = full_date)::DECIMAL(36, 5) AS purchased,
           (SELECT coalesce(sum(credit_amount), 0) FROM fact_credit
            WHERE credit_date = full_date)::DECIMAL(22, 2) AS credit_given
    FROM dim_date
)
SELECT *, (received - purchased)::DECIMAL(36, 5) AS net_cash,
       (sum(received - purchased) OVER (ORDER BY date))::DECIMAL(36, 5) AS running_cash
FROM days
