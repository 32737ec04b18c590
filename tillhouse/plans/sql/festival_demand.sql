WITH units AS (
    SELECT festival_seq, product_id,
           sum(quantity) FILTER (sale_date <= start_date - 8) AS before,
           sum(quantity) FILTER (sale_date >= start_date - 7) AS during
    FROM clean_festivals JOIN clean_sales ON sale_date BETWEEN start_date - 14 AND start_date
    GROUP BY ALL
), grid AS (
    SELECT festival_seq, festival_id, festival_name,
           unnest((SELECT list(product_id) FROM dim_product)) AS product_id
    FROM clean_festivals
), cells AS (
    SELECT grid.*, coalesce(before, 0)::DECIMAL(22, 3) AS baseline_units,
           coalesce(during, 0)::DECIMAL(22, 3) AS festival_window_units,
           nullif(baseline_units * 1000, 0)::HUGEINT AS divisor,
           ((festival_window_units - baseline_units) * 1000)::HUGEINT * 10000 AS dividend,
           abs(dividend) // divisor AS whole,
           abs(dividend) % divisor * 2 AS twice_rest
    FROM grid LEFT JOIN units USING (festival_seq, product_id)
)
SELECT * EXCLUDE (divisor, dividend, whole, twice_rest),
       (sign(dividend) * (whole + (twice_rest + whole % 2 > divisor)::INT))::DOUBLE / 100
           AS demand_change_pct
FROM cells
