WITH pairs(table_name, sku_id, warehouse_id) AS (
    SELECT 'fact_demand_daily', sku_id, warehouse_id FROM fact_demand_daily
    UNION ALL SELECT 'fact_orders', sku_id, warehouse_id FROM fact_orders
    UNION ALL SELECT 'fact_inventory_snapshot', sku_id, warehouse_id FROM fact_inventory_snapshot
    UNION ALL SELECT 'fact_purchase_orders', sku_id, warehouse_id FROM fact_purchase_orders
    UNION ALL SELECT 'fact_shipments', sku_id, warehouse_id FROM fact_shipments
), orphans(table_name, column_name, missing_id) AS (
    SELECT table_name, 'sku_id', sku_id FROM pairs ANTI JOIN dim_skus USING (sku_id)
    UNION ALL
    SELECT table_name, 'warehouse_id', warehouse_id
    FROM pairs ANTI JOIN dim_warehouses USING (warehouse_id)
    UNION ALL
    SELECT 'fact_purchase_orders', 'vendor_id', vendor_id
    FROM fact_purchase_orders ANTI JOIN dim_vendors USING (vendor_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
