-- Clean sales with their month and their product's category.
SELECT s.*, strftime(sale_date, '%Y-%m') AS month, p.category
FROM fact_sales s LEFT JOIN dim_product p ON p.product_id = s.product_id
