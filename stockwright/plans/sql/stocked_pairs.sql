-- Every stocked pair with its position, trailing demand, product and warehouse.
SELECT
    * EXCLUDE (units_30d, units_90d, units_365d, units_std_90d),
    ifnull(units_30d, 0) AS sold_30,
    ifnull(units_90d, 0) AS sold_90,
    ifnull(units_365d, 0) AS sold_365,
    ifnull(units_std_90d, 0) AS deviation,
    ifnull(contract_lead_time_days, 14) AS lead_days,
    30 * on_hand_units / nullif(sold_30, 0) AS cover
FROM {inventory_position}
LEFT JOIN {demand_history} USING (sku_id, warehouse_id)
LEFT JOIN {products} USING (sku_id)
LEFT JOIN dim_warehouses USING (warehouse_id)
