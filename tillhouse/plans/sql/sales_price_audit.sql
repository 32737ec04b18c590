SELECT sale_id, sale_date, s.product_id, sales_amount, selling_price AS list_price,
       (quantity::DECIMAL(24, 3) * (selling_price - discount_per_unit))::DECIMAL(26, 5)
           AS expected_amount,
       (sales_amount - expected_amount)::DECIMAL(26, 5) AS gap
FROM clean_sales s ASOF JOIN closing_prices p
    ON p.product_id = s.product_id AND s.sale_date >= p.load_date
WHERE abs(gap) > 1
