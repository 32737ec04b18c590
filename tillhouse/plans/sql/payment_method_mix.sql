SELECT month, customer_type,
       coalesce(sum(sales_amount) FILTER (payment_method = 'CASH'), 0)::DECIMAL(22, 2) AS cash,
       coalesce(sum(sales_amount) FILTER (payment_method = 'UPI'), 0)::DECIMAL(22, 2) AS upi,
       coalesce(sum(sales_amount) FILTER (payment_method = 'CARD'), 0)::DECIMAL(22, 2) AS card,
       coalesce(sum(sales_amount) FILTER (payment_method = 'CREDIT'), 0)::DECIMAL(22, 2) AS credit,
       (coalesce(sum(sales_amount), 0) - cash - upi - card - credit)::DECIMAL(22, 2) AS other,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue,
       credit::DOUBLE / sum(sales_amount)::DOUBLE AS credit_share
FROM categorised_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY month, customer_type
