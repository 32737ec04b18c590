SELECT purchase_id, f.product_id, s.unit_cost AS stated_cost, f.unit_cost,
       s.purchase_amount AS stated_amount, f.purchase_amount,
       CASE WHEN s.unit_cost IS NULL THEN if(f.unit_cost IS NULL, 'COST_UNKNOWN', 'COST_FILLED')
            WHEN (s.purchase_amount IS NULL) <> (f.purchase_amount IS NULL)
                OR abs(s.purchase_amount - f.purchase_amount) > 0.005 THEN 'AMOUNT_RESTATED'
       END AS repair
FROM fact_purchases f JOIN stated_purchases s USING (purchase_id)
WHERE repair IS NOT NULL
