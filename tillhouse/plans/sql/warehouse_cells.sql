-- One row per value in the warehouse and the quality report, as JSON. Every table also gives one
-- row of nulls with is_row false, so that an empty table still shows its columns.
WITH padding AS (SELECT false AS is_row), records AS (
    SELECT 'dim_date' AS table_name, to_json(t) AS record
    FROM (FROM dim_date UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'dim_product', to_json(t)
    FROM (FROM dim_product UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'dim_customer', to_json(t)
    FROM (FROM dim_customer UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'dim_supplier', to_json(t)
    FROM (FROM dim_supplier UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'fact_sales', to_json(t)
    FROM (FROM fact_sales UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'fact_payments', to_json(t)
    FROM (FROM fact_payments UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'fact_purchases', to_json(t)
    FROM (FROM fact_purchases UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'fact_credit', to_json(t)
    FROM (FROM fact_credit UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'inventory_snapshot', to_json(t)
    FROM (FROM inventory_snapshot UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'payment_reconciliation', to_json(t)
    FROM (FROM payment_reconciliation UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'festival_demand', to_json(t)
    FROM (FROM festival_demand UNION ALL BY NAME FROM padding) t
    UNION ALL SELECT 'data_quality_report', to_json(t)
    FROM (FROM data_quality_report UNION ALL BY NAME FROM padding) t
), cells AS (
    SELECT table_name, json_extract_string(record, 'is_row') IS NULL AS is_row,
           unnest(json_keys(record)) AS column_name,
           generate_subscripts(json_keys(record), 1)::INT AS position,
           unnest(json_extract_string(record, '$.*')) AS cell
    FROM records
)
SELECT * FROM cells WHERE column_name <> 'is_row'
