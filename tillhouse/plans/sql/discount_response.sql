WITH points AS (
    SELECT category, ln(quantity::DOUBLE) AS y, quantity::DECIMAL(24, 3) * discount_per_unit AS d,
           d::DOUBLE / (sales_amount + d)::DOUBLE AS rate
    FROM categorised_sales
    WHERE quantity IS NOT NULL AND sales_amount IS NOT NULL AND discount_per_unit >= 0
)
SELECT category, count(*) AS sale_count, avg(rate) AS mean_rate,
       if(max(rate) - min(rate) < 0.001, NULL, regr_intercept(y, rate)) AS intercept,
       if(max(rate) - min(rate) < 0.001, NULL, regr_slope(y, rate)) AS slope
FROM points
GROUP BY category
HAVING count(*) >= 30
