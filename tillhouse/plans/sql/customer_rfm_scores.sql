SELECT a.*, coalesce(outstanding, 0)::DECIMAL(22, 2) AS outstanding,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customer_activity a LEFT JOIN outstanding_by_customer USING (customer_id)
