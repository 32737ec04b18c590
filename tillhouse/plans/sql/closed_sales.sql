-- The clean sales as they stood when the books were last closed.
SELECT * FROM typed_sales
WHERE is_valid AND load_date <= DATE '2026-08-31'
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY sale_id)
