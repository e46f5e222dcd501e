SELECT
    sku_id, warehouse_id, sku_name, abc_class, inventory_position, reorder_point_baseline,
    stockout_risk_score, days_of_supply_30d, is_slow_moving,
    ['imminent_stockout', 'reorder_needed', 'excess_inventory'][list_position(
        [stockout_risk_score >= 0.85, needs_reorder, days_of_supply_30d > 180 AND is_slow_moving],
        true
    )] AS alert_type
FROM {inventory_health}
JOIN (
    SELECT sku_id, warehouse_id, reorder_point_baseline, needs_reorder
    FROM {reorder_recommendations}
) USING (sku_id, warehouse_id)
WHERE alert_type IS NOT NULL
