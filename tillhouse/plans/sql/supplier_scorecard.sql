WITH activity AS (
    SELECT supplier_id, count(*) AS purchases, count(DISTINCT product_id) AS products,
           sum(purchase_amount) AS spent,
           sum(quantity::DECIMAL(24, 3) * (unit_cost - cost_price)) AS premium,
           max(purchase_date) AS last_purchase_date
    FROM fact_purchases LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT supplier_id, supplier_name, coalesce(purchases, 0) AS purchase_count,
       coalesce(products, 0) AS product_count, coalesce(spent, 0)::DECIMAL(36, 5) AS spend,
       coalesce(premium, 0)::DECIMAL(36, 5) AS price_variance, last_purchase_date,
       spend::DOUBLE / nullif(sum(spent) OVER (), 0)::DOUBLE AS spend_share
FROM (FROM dim_supplier WHERE supplier_id IS NOT NULL) FULL JOIN activity USING (supplier_id)
