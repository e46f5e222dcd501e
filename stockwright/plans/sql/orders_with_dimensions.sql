SELECT
    order_id, sku_id, warehouse_id, units_ordered, sku_name, category, abc_class, primary_vendor_id,
    warehouse_name, region, vendor_name, contract_lead_time_days, target_service_level
FROM fact_orders
LEFT JOIN {products} USING (sku_id)
LEFT JOIN dim_warehouses USING (warehouse_id)
