SELECT
    s.warehouse_id, count(*) AS shipment_count_90d,
    ifnull(sum(units_shipped), 0)::BIGINT AS units_shipped_90d,
    avg(shipped_date - order_date::DATE) AS avg_order_to_ship_days,
    avg(delivered_date - shipped_date) AS avg_transit_days,
    count(*) FILTER (delivered_date <= promised_date) / count(*) AS on_time_rate_90d
FROM {stage_shipments} s JOIN fact_orders USING (order_id)
WHERE shipped_date > (SELECT max(shipped_date)::DATE - 90 FROM fact_shipments)
GROUP BY ALL
