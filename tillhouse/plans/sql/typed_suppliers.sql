-- Every raw supplier row, with missing values as null.
SELECT row_seq, load_date, $text(supplier_id) AS supplier_id, $text(supplier_name) AS supplier_name
FROM raw_suppliers
