SELECT
    sku_id, warehouse_id, sold_365 AS units_365d, avg_on_hand_units,
    if(avg_on_hand_units > 0, sold_365 / avg_on_hand_units, NULL) AS turns,
    if(sold_30 > 0 AND cover < 999, cover, 999) AS days_of_supply_30d,
    (turns < 2 AND days_of_supply_30d > 180) IS TRUE AS is_excess
FROM {stocked_pairs}
LEFT JOIN (
    SELECT sku_id, warehouse_id, avg(on_hand_units) AS avg_on_hand_units
    FROM (SELECT DISTINCT * FROM fact_inventory_snapshot)
    WHERE snapshot_date > (SELECT max(demand_date) - 365 FROM fact_demand_daily)
    GROUP BY ALL
) USING (sku_id, warehouse_id)
