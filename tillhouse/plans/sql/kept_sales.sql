-- The first valid row of each sale, with its landing columns.
SELECT * EXCLUDE (is_valid) FROM typed_sales
WHERE is_valid
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY sale_id)
