WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, sale_date, product_id FROM clean_sales
    WHERE customer_id IS NOT NULL
), baskets AS (SELECT count(DISTINCT (customer_id, sale_date)) AS n FROM items),
shares AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / (SELECT n FROM baskets) AS share FROM items
), subsets AS (
    SELECT customer_id, sale_date, [product_id] AS members, share AS chance FROM shares
    UNION ALL
    SELECT customer_id, sale_date, list_append(members, product_id), chance * share
    FROM subsets JOIN shares USING (customer_id, sale_date)
    WHERE len(members) < 4 AND product_id > members[-1]
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
       count(*) AS basket_count, count(*) / (SELECT n FROM baskets) / max(chance) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= 5
