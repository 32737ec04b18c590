WITH debts AS (
    SELECT customer_id, outstanding_amount AS owed, DATE '2026-09-30' - due_date AS late
    FROM fact_credit WHERE outstanding_amount > 0
)
SELECT customer_id, customer_name, phone,
       sum(if(late <= 0, owed, 0))::DECIMAL(22, 2) AS not_due,
       sum(if(late BETWEEN 1 AND 30, owed, 0))::DECIMAL(22, 2) AS days_1_30,
       sum(if(late BETWEEN 31 AND 60, owed, 0))::DECIMAL(22, 2) AS days_31_60,
       sum(if(late BETWEEN 61 AND 90, owed, 0))::DECIMAL(22, 2) AS days_61_90,
       sum(if(late > 90, owed, 0))::DECIMAL(22, 2) AS days_over_90,
       sum(if(late IS NULL, owed, 0))::DECIMAL(22, 2) AS no_due_date,
       sum(owed)::DECIMAL(22, 2) AS outstanding
FROM debts LEFT JOIN dim_customer USING (customer_id)
GROUP BY ALL
