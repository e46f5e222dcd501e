SELECT
    ifnull(sum(shipment_count_90d), 0)::BIGINT AS shipment_count_90d,
    ifnull(sum(units_shipped_90d), 0)::BIGINT AS units_shipped_90d,
    avg(on_time_rate_90d) AS avg_on_time_rate_90d,
    ifnull(sum(backlog_units_30d), 0)::BIGINT AS backlog_units_30d
FROM {warehouse_performance}
