SELECT
    sku_id, warehouse_id, sold_30 / 30 AS avg_daily_demand, deviation AS std_daily_demand,
    lead_days AS lead_time_days, 0.0008 * unit_cost AS holding_cost_per_unit_per_day,
    coalesce(stockout_penalty_per_unit, class_penalty, 5) AS stockout_penalty_per_unit,
    ifnull(target_service_level, 0.95) AS target_service_level,
    ifnull(capacity_units, 100000) AS capacity_units
FROM {stocked_pairs} LEFT JOIN stockout_cost_overrides USING (sku_id)
