SELECT
    region, ship_month, count(*) AS shipment_count,
    count(*) FILTER (otif_status = 'on_time_in_full') AS otif_count,
    otif_count / shipment_count AS otif_rate
FROM {shipment_otif_lines} JOIN dim_warehouses USING (warehouse_id)
WHERE ship_month IS NOT NULL AND region IS NOT NULL
GROUP BY region, ship_month
