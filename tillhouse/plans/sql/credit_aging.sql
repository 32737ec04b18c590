SELECT customer_id, sum(outstanding_amount)::DECIMAL(22, 2) AS outstanding,
       max(greatest(DATE '2026-09-30' - credit_date, 0))::INT AS max_days
FROM fact_credit
WHERE outstanding_amount > 0
GROUP BY ALL
ORDER BY outstanding DESC, customer_id
LIMIT 15
