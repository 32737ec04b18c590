WITH records AS (
    SELECT 'products' AS dataset, row_seq, product_id AS record_id, to_json(t) AS record
    FROM typed_products t
    UNION ALL SELECT 'customers', row_seq, customer_id, to_json(t) FROM typed_customers t
    UNION ALL SELECT 'suppliers', row_seq, supplier_id, to_json(t) FROM typed_suppliers t
    UNION ALL SELECT 'sales', row_seq, sale_id, to_json(t) FROM typed_sales t WHERE is_valid
    UNION ALL
    SELECT 'payments', row_seq, transaction_id, to_json(t) FROM typed_payments t WHERE is_valid
    UNION ALL
    SELECT 'purchases', row_seq, purchase_id, to_json(t) FROM typed_purchases t WHERE is_valid
    UNION ALL SELECT 'credit', row_seq, credit_id, to_json(t) FROM typed_credit t WHERE is_valid
), dropped AS (
    SELECT *, first(row_seq) OVER same_id AS kept_row_seq, first(record) OVER same_id AS kept
    FROM records
    WINDOW same_id AS (PARTITION BY dataset, record_id ORDER BY row_seq)
    QUALIFY row_seq > kept_row_seq
)
SELECT dataset, row_seq, record_id, kept_row_seq,
       coalesce(array_to_string([
           name FOR name IN json_keys(record)
           IF name NOT IN ('row_seq', 'load_date', 'outstanding_amount')
               AND json_extract_string(record, name)
                   IS DISTINCT FROM json_extract_string(kept, name)
       ], ','), '') AS differing_columns
FROM dropped
