SELECT
    row_number() OVER (ORDER BY cost_savings_vs_textbook DESC NULLS LAST, sku_id, warehouse_id)::INT
        AS list_position,
    sku_id, warehouse_id, sku_name, category, abc_class, inventory_position,
    reorder_point_textbook, reorder_point_optimized, expected_total_cost, cost_savings_vs_textbook
FROM {replenishment_view}
WHERE needs_reorder AND abc_class IS NOT NULL
QUALIFY list_position <= 50
