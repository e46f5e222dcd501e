SELECT
    * EXCLUDE (location_lat, location_lon) REPLACE (
        ifnull(shipment_count_90d, 0) AS shipment_count_90d,
        ifnull(units_shipped_90d, 0) AS units_shipped_90d,
        ifnull(on_time_rate_90d, 0) AS on_time_rate_90d,
        ifnull(backlog_count_30d, 0) AS backlog_count_30d,
        ifnull(backlog_units_30d, 0) AS backlog_units_30d
    )
FROM dim_warehouses
LEFT JOIN {shipping_speed} USING (warehouse_id)
LEFT JOIN {order_backlog} USING (warehouse_id)
