-- The first valid row of each purchase, with its cost and amount as the source states them.
SELECT * EXCLUDE (is_valid) FROM typed_purchases
WHERE is_valid
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY purchase_id)
