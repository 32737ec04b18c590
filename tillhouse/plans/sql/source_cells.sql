-- One row per value of every source column, and one with a null row_seq for the column itself.
WITH padded AS (SELECT NULL::BIGINT AS row_seq)
SELECT 'products' AS dataset, * FROM (FROM raw_products UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'customers', * FROM (FROM raw_customers UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'suppliers', * FROM (FROM raw_suppliers UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'sales', * FROM (FROM raw_sales UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'payments', * FROM (FROM raw_payments UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'purchases', * FROM (FROM raw_purchases UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'credit', * FROM (FROM raw_credit UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
UNION ALL SELECT 'festivals', * FROM (FROM raw_festivals UNION ALL BY NAME FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, load_date))))
