SELECT dataset, column_name, missing_id, count(*) AS row_count, min(d) AS first_date,
       max(d) AS last_date
FROM (
    SELECT 'sales' AS dataset, 'product_id' AS column_name, product_id AS missing_id, sale_date AS d
    FROM clean_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'sales', 'customer_id', customer_id, sale_date
    FROM clean_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'purchases', 'product_id', product_id, purchase_date
    FROM fact_purchases ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'purchases', 'supplier_id', supplier_id, purchase_date
    FROM fact_purchases ANTI JOIN dim_supplier USING (supplier_id)
    UNION ALL SELECT 'credit', 'customer_id', customer_id, credit_date
    FROM fact_credit ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'payments', 'sale_id', sale_id, transaction_date
    FROM fact_payments ANTI JOIN clean_sales USING (sale_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
