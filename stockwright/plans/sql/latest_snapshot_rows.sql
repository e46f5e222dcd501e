SELECT *
FROM {stage_inventory}
QUALIFY rank() OVER (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date DESC) = 1
