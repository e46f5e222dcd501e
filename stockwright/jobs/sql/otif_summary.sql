SELECT
    warehouse_id, warehouse_name, region, category, ship_month,
    count(*) AS shipment_count,
    count(*) FILTER (otif_status = 'on_time_in_full') AS otif_count,
    count(*) FILTER (otif_status = 'late_only') AS late_only_count,
    count(*) FILTER (otif_status = 'short_only') AS short_only_count,
    count(*) FILTER (otif_status = 'late_and_short') AS late_and_short_count,
    otif_count / shipment_count AS otif_rate,
    if(sum(units_ordered) = 0, NULL, sum(units_shipped) / sum(units_ordered)) AS fill_rate
FROM {shipment_otif_lines}
LEFT JOIN dim_skus USING (sku_id)
LEFT JOIN dim_warehouses USING (warehouse_id)
GROUP BY warehouse_id, warehouse_name, region, category, ship_month
