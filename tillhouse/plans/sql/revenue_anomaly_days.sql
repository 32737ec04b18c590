WITH days AS (
    SELECT category, sale_date, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM categorised_sales GROUP BY ALL
), centred AS (
    SELECT *,
           median(revenue::DECIMAL(26, 6)) OVER (PARTITION BY category, isodow(sale_date)) AS usual
    FROM days
), scaled AS (
    SELECT *, median(abs(revenue - usual)) OVER (PARTITION BY category, isodow(sale_date)) AS mad
    FROM centred
)
SELECT category, sale_date, revenue, usual::DOUBLE AS usual_revenue, mad::DOUBLE AS spread,
       (revenue - usual)::DOUBLE / mad::DOUBLE AS score
FROM scaled
WHERE mad > 0 AND abs(revenue - usual) > 5 * mad
