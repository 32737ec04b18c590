-- Every row of the seven keyed sources: whether it is valid, kept and incomplete.
SELECT *,
       is_valid AND row_seq = min(row_seq) OVER (PARTITION BY dataset, record_id, is_valid)
           AS is_kept
FROM (
    SELECT 'products' AS dataset, row_seq, load_date, product_id AS record_id, true AS is_valid,
           product_id IS NULL OR product_name IS NULL AS is_incomplete
    FROM typed_products
    UNION ALL
    SELECT 'customers', row_seq, load_date, customer_id, true,
           customer_id IS NULL OR customer_name IS NULL
    FROM typed_customers
    UNION ALL
    SELECT 'suppliers', row_seq, load_date, supplier_id, true,
           supplier_id IS NULL OR supplier_name IS NULL
    FROM typed_suppliers
    UNION ALL
    SELECT 'sales', row_seq, load_date, sale_id, is_valid, false FROM typed_sales
    UNION ALL
    SELECT 'payments', row_seq, load_date, transaction_id, is_valid, false FROM typed_payments
    UNION ALL
    SELECT 'purchases', row_seq, load_date, purchase_id, is_valid, unit_cost IS NULL
    FROM typed_purchases
    UNION ALL
    SELECT 'credit', row_seq, load_date, credit_id, is_valid, false FROM typed_credit
)
