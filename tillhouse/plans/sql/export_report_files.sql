SELECT table_name AS report, column_name, position, count(*) FILTER (is_row) AS record_count,
       record_count - count(cell) AS empty_count,
       CASE WHEN NOT regexp_matches(column_name, '(dataset|status|date|_id|_name|category)$')
            THEN coalesce(fsum(TRY_CAST(cell AS DOUBLE)), 0) END AS total
FROM warehouse_cells
WHERE table_name IN (
    'data_quality_report', 'payment_reconciliation', 'inventory_snapshot', 'festival_demand'
)
GROUP BY table_name, column_name, position
