SELECT
    warehouse_id, warehouse_name, region, on_time_rate_90d, backlog_units_30d,
    row_number() OVER (ORDER BY on_time_rate_90d DESC, warehouse_id)::INT AS on_time_position,
    row_number() OVER (ORDER BY backlog_units_30d DESC, warehouse_id)::INT AS backlog_position
FROM {warehouse_performance}
