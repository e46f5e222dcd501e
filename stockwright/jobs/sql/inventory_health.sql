SELECT
    sku_id, warehouse_id, sku_name, category, abc_class, warehouse_name, region,
    latest_snapshot_date, on_hand_units, reserved_units, in_transit_units, available_units,
    inventory_position,
    sold_30 / 30 AS avg_daily_demand_30d,
    sold_90 / 90 AS avg_daily_demand_90d,
    if(sold_30 > 0 AND cover < 999, cover, 999) AS days_of_supply_30d,
    if(
        0 IN (sold_30, on_hand_units),
        1e0,
        if(cover < 7, 0.85, if(cover < 14, 0.55, if(cover < 30, 0.20, 0.05)))
    ) AS stockout_risk_score,
    sold_90 = 0 OR (90 * on_hand_units / sold_90 > shelf_life_days / 2) IS TRUE AS is_slow_moving,
    on_hand_units * unit_cost AS on_hand_value_usd,
    target_service_level
FROM {stocked_pairs}
