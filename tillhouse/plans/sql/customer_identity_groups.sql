WITH RECURSIVE phones AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM typed_customers
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM phones a JOIN phones b USING (digits)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
), reachable AS (
    SELECT customer_id, customer_id AS other FROM phones
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT r.customer_id, min(other) AS group_id, count(*) AS group_size,
       coalesce(sum(outstanding), 0)::DECIMAL(22, 2) AS group_outstanding
FROM reachable r LEFT JOIN outstanding_by_customer o ON o.customer_id = other
GROUP BY ALL
