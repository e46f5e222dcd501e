SELECT
    c.*, unit_cost, selling_price,
    on_hand_units * unit_cost AS on_hand_value_usd,
    selling_price - unit_cost AS unit_margin
FROM (
    SELECT DISTINCT snapshot_date, sku_id, warehouse_id, on_hand_units FROM fact_inventory_snapshot
) c
ASOF LEFT JOIN sku_extracts e ON e.sku_id = c.sku_id AND snapshot_date::TIMESTAMP >= extracted_at
