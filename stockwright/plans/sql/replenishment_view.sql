SELECT
    sku_id, warehouse_id, sku_name, category, abc_class, inventory_position,
    reorder_point_baseline, needs_reorder, reorder_point_optimized, reorder_point_textbook,
    expected_total_cost, cost_savings_vs_textbook
FROM {reorder_recommendations} LEFT JOIN {optimize_reorder_points} USING (sku_id, warehouse_id)
