SELECT dataset, column_name, count(row_seq) AS row_count,
       count(row_seq) - count(stated) AS missing_count,
       count(stated) FILTER (CASE
           WHEN column_name LIKE '%date' THEN $day(stated) IS NULL
           WHEN column_name = 'quantity' THEN $quantity(stated) IS NULL
           WHEN column_name = 'reorder_level' THEN $whole(stated) IS NULL
           WHEN regexp_matches(column_name, 'amount|price|cost|discount')
               THEN $money(stated) IS NULL
       END) AS unreadable_count,
       count(DISTINCT stated) AS distinct_count, max(length(stated))::INT AS max_length
FROM (SELECT *, $text(cell) AS stated FROM source_cells)
GROUP BY ALL
