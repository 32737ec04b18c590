WITH checks AS (
    SELECT 'dim_product' AS table_name, unnest([
        ('product_id', 'unique', count(product_id) - count(DISTINCT product_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('product_name', 'not_null', count(*) - count(product_name)),
        ('category', 'not_null', count(*) - count(category)),
        ('product_name', 'max_length', count(*) FILTER (length(product_name) > 150))
    ]) AS outcome FROM dim_product
    UNION ALL SELECT 'dim_customer', unnest([
        ('customer_id', 'unique', count(customer_id) - count(DISTINCT customer_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('customer_name', 'not_null', count(*) - count(customer_name)),
        ('customer_name', 'max_length', count(*) FILTER (length(customer_name) > 150))
    ]) FROM dim_customer
    UNION ALL SELECT 'dim_supplier', unnest([
        ('supplier_id', 'unique', count(supplier_id) - count(DISTINCT supplier_id)),
        ('supplier_id', 'not_null', count(*) - count(supplier_id)),
        ('supplier_name', 'not_null', count(*) - count(supplier_name)),
        ('supplier_name', 'max_length', count(*) FILTER (length(supplier_name) > 150))
    ]) FROM dim_supplier
    UNION ALL SELECT 'fact_sales', unnest([
        ('sale_id', 'unique', count(sale_id) - count(DISTINCT sale_id)),
        ('sale_id', 'not_null', count(*) - count(sale_id)),
        ('sale_date', 'not_null', count(*) - count(sale_date)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('quantity', 'positive', count(*) FILTER (coalesce(quantity, 0) <= 0)),
        ('gross_profit', 'profit_identity',
         count(*) FILTER (coalesce(abs(revenue - cogs - gross_profit), 1) >= 0.001))
    ]) FROM fact_sales
)
SELECT table_name, outcome[1] AS column_name, outcome[2] AS rule, outcome[3] AS violations,
       violations = 0 AS passed
FROM checks
