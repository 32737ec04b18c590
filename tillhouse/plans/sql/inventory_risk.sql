SELECT * EXCLUDE (category, reorder_level) FROM inventory_snapshot
ORDER BY estimated_days_remaining, product_id NULLS LAST
LIMIT 15
