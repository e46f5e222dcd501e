SELECT
    sku_id, warehouse_id, sku_name, category, abc_class, unit_cost, primary_vendor_id,
    contract_lead_time_days, lead_time_variance_days, target_service_level, inventory_position,
    sold_30 / 30 AS avg_daily_demand_30d, deviation AS units_std_90d,
    ifnull(forecast_units_30d, 0) AS forecast_units_30d,
    if(lead_days >= 0, 1.65 * sqrt(abs(lead_days)) * deviation, NULL) AS safety_stock_baseline,
    sold_30 / 30 * lead_days + safety_stock_baseline AS reorder_point_baseline,
    (inventory_position < reorder_point_baseline) IS TRUE AS needs_reorder
FROM {stocked_pairs} LEFT JOIN {forecast_total} USING (sku_id, warehouse_id)
