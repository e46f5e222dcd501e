SELECT DISTINCT sku_id, warehouse_id, * EXCLUDE (sku_id, warehouse_id) FROM {latest_snapshot_rows}
