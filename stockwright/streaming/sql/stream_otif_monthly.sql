SELECT
    warehouse_id, ship_month, count(*) AS shipment_count,
    count(*) FILTER (otif_status = 'on_time_in_full') AS otif_count,
    otif_count / shipment_count AS otif_rate
FROM {shipment_otif_lines}
GROUP BY warehouse_id, ship_month
