SELECT * EXCLUDE (row_seq, load_date) FROM kept_sales
