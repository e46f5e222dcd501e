SELECT
    sku_id, warehouse_id, category, on_hand_units, shelf_life_days,
    on_hand_units - greatest(sold_90, 0) * shelf_life_days / 90 AS unsold_units,
    unsold_units * unit_cost AS writedown_usd,
    unsold_units * shelf_life_days * storage_cost_per_unit_per_day AS storage_cost_usd
FROM {stocked_pairs}
WHERE shelf_life_days > 0 AND unsold_units > 0
