WITH faults AS (
    SELECT 'sales' AS dataset, row_seq, sale_id AS record_id,
           concat_ws(',', if(sale_id IS NULL, 'sale_id', NULL),
                     if(sale_date IS NULL, 'sale_date', NULL),
                     if(product_id IS NULL, 'product_id', NULL),
                     if(quantity <= 0, 'quantity', NULL),
                     if(sales_amount <= 0, 'sales_amount', NULL)) AS failed_columns
    FROM typed_sales
    UNION ALL
    SELECT 'payments', row_seq, transaction_id,
           concat_ws(',', if(transaction_id IS NULL, 'transaction_id', NULL),
                     if(sale_id IS NULL, 'sale_id', NULL),
                     if(transaction_date IS NULL, 'transaction_date', NULL),
                     if(amount <= 0, 'amount', NULL))
    FROM typed_payments
    UNION ALL
    SELECT 'purchases', row_seq, purchase_id,
           concat_ws(',', if(purchase_id IS NULL, 'purchase_id', NULL),
                     if(purchase_date IS NULL, 'purchase_date', NULL),
                     if(product_id IS NULL, 'product_id', NULL),
                     if(quantity <= 0, 'quantity', NULL))
    FROM typed_purchases
    UNION ALL
    SELECT 'credit', row_seq, credit_id,
           concat_ws(',', if(credit_id IS NULL, 'credit_id', NULL),
                     if(customer_id IS NULL, 'customer_id', NULL),
                     if(credit_date IS NULL, 'credit_date', NULL),
                     if(credit_amount <= 0, 'credit_amount', NULL))
    FROM typed_credit
)
SELECT *, bool_or(failed_columns = '') OVER (PARTITION BY dataset, record_id) AS recovered
FROM faults
QUALIFY failed_columns <> ''
