WITH openings AS (
    SELECT * FROM closing_prices
    WINDOW nights AS (PARTITION BY product_id ORDER BY load_date)
    QUALIFY row_number() OVER nights = 1
        OR cost_price IS DISTINCT FROM lag(cost_price) OVER nights
        OR selling_price IS DISTINCT FROM lag(selling_price) OVER nights
)
SELECT product_id, (row_number() OVER nights)::INT AS version, cost_price, selling_price,
       load_date AS valid_from, lead(load_date) OVER nights AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW nights AS (PARTITION BY product_id ORDER BY load_date)
