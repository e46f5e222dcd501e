SELECT
    row_number() OVER (ORDER BY on_hand_value_usd DESC NULLS LAST, sku_id, warehouse_id)::INT
        AS list_position,
    sku_id, warehouse_id, sku_name, category, abc_class, warehouse_name, on_hand_units,
    days_of_supply_30d, on_hand_value_usd
FROM {inventory_health}
WHERE is_slow_moving AND abc_class IS NOT NULL AND region IS NOT NULL
QUALIFY list_position <= 20
