SELECT * EXCLUDE (row_seq, load_date, is_valid), strftime(credit_date, '%Y%m%d')::INT AS date_id
FROM typed_credit
WHERE is_valid
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY credit_id)
