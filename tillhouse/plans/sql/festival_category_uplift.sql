WITH grid AS (
    SELECT festival_seq, festival_name, start_date AS opens,
           if(end_date >= start_date, end_date, start_date) AS closes,
           unnest((SELECT list(DISTINCT category) FROM categorised_sales)) AS category
    FROM clean_festivals
    WHERE start_date IS NOT NULL
)
SELECT festival_seq, festival_name, g.category,
       coalesce(sum(quantity) FILTER (opens - sale_date BETWEEN 8 AND 14), 0)::DECIMAL(22, 3)
           AS baseline_units,
       coalesce(sum(quantity) FILTER (opens - sale_date BETWEEN 1 AND 7), 0)::DECIMAL(22, 3)
           AS lead_units,
       coalesce(sum(quantity) FILTER (sale_date BETWEEN opens AND closes), 0)::DECIMAL(22, 3)
           AS during_units,
       coalesce(sum(quantity) FILTER (sale_date - closes BETWEEN 1 AND 7), 0)::DECIMAL(22, 3)
           AS after_units,
       ((lead_units + during_units)::DOUBLE / (7 + (closes - opens + 1)))
           / (nullif(baseline_units, 0)::DOUBLE / 7) AS uplift
FROM grid g JOIN categorised_sales s ON s.category IS NOT DISTINCT FROM g.category
GROUP BY festival_seq, festival_name, g.category, opens, closes
